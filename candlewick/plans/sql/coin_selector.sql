-- uses: candles
SELECT coin_id, CAST(row_number() OVER (ORDER BY coin_id) AS INTEGER) AS position
FROM (SELECT DISTINCT coin_id FROM candles)

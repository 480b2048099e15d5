-- uses: candles
SELECT max(price_date) AS latest_date, count(DISTINCT coin_id) AS n_coins, count(*) AS n_candles FROM candles

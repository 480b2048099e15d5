-- uses: candles
SELECT coin_id, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS n_days,
       count(*) FILTER (WHERE is_complete_day) AS n_complete,
       CAST(max(price_date) - min(price_date) + 1 - count(*) AS BIGINT) AS n_missing_dates
FROM candles GROUP BY 1

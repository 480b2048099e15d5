-- uses: candles
SELECT price_date, count(*) AS n_coins, count(*) FILTER (WHERE is_complete_day) AS n_complete,
       CAST(sum(n_hourly_points) AS BIGINT) AS n_ticks
FROM candles GROUP BY 1

-- uses: candles
SELECT CASE grouping(coin_id) * 2 + grouping(month) WHEN 0 THEN 'coin_month' WHEN 1 THEN 'coin' WHEN 2 THEN 'month' ELSE 'all' END AS level,
       coin_id, month, count(DISTINCT coin) AS n_coins, count(*) AS n_days, count(*) FILTER (WHERE is_complete_day) AS n_complete,
       CAST(sum(n_hourly_points) AS BIGINT) AS n_ticks
FROM (SELECT *, coin_id AS coin, CAST(date_trunc('month', price_date) AS DATE) AS month FROM candles)
GROUP BY GROUPING SETS ((coin_id, month), (coin_id), (month), ())
HAVING count(*) > 0

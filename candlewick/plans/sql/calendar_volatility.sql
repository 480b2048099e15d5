-- uses: metrics
SELECT coin_id, price_date,
       stddev_samp(r) OVER week * sqrt(365) AS volatility_7d_ann, stddev_samp(r) OVER month * sqrt(365) AS volatility_30d_ann,
       count(r) OVER week AS n_returns_7d, count(r) OVER month AS n_returns_30d
FROM (
    SELECT a.coin_id, a.price_date, CASE WHEN b.coin_id IS NOT NULL THEN a.daily_log_return END AS r
    FROM metrics a LEFT JOIN metrics b ON b.coin_id = a.coin_id AND b.price_date = a.price_date - 1
)
WINDOW week AS (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
       month AS (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)

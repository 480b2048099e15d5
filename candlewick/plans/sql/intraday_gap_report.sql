-- uses: staged_prices
WITH g AS (
    SELECT coin_id, CAST(price_at AS DATE) AS price_date,
           epoch_us(price_at - lag(price_at) OVER (PARTITION BY coin_id, CAST(price_at AS DATE) ORDER BY price_at))
               / 1000000.0 AS gap_s
    FROM staged_prices
)
SELECT coin_id, price_date, count(*) AS n_ticks, max(gap_s) / 60.0 AS max_gap_minutes,
       count(*) FILTER (WHERE gap_s > 7200) AS n_long_gaps
FROM g GROUP BY 1, 2

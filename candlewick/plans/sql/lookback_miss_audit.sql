-- uses: run_bounds
SELECT coin_id, CAST(price_at AS DATE) AS price_date, count(DISTINCT (ts_ms, loaded_at)) AS n_missed,
       min(loaded_at) AS first_missed_load
FROM valid_ticks v JOIN run_bounds b USING (loaded_at)
WHERE b.bound_date IS NOT NULL AND CAST(v.price_at AS DATE) < b.bound_date - INTERVAL 3 DAY
GROUP BY 1, 2

-- uses: valid_ticks
SELECT coin_id, ts_ms, min(loaded_at) AS first_loaded_at, max(loaded_at) AS final_loaded_at,
       arg_min(price_usd, loaded_at) AS first_price, arg_max(price_usd, loaded_at) AS final_price,
       count(DISTINCT loaded_at) AS n_loads
FROM valid_ticks
GROUP BY 1, 2
HAVING count(DISTINCT loaded_at) >= 2 AND arg_min(price_usd, loaded_at) <> arg_max(price_usd, loaded_at)

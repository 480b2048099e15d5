SELECT timezone('UTC', CAST(_loaded_at AS TIMESTAMPTZ)) AS loaded_at, count(*) AS n_rows,
       count(*) FILTER (WHERE price_usd IS NULL) AS n_null_price,
       count(*) FILTER (WHERE isnan(price_usd)) AS n_nan_price,
       count(*) FILTER (WHERE price_usd <= 0) AS n_non_positive,
       count(*) FILTER (WHERE market_cap_usd IS NULL) AS n_null_cap,
       count(*) FILTER (WHERE volume_24h_usd IS NULL) AS n_null_volume,
       count(*) - count(DISTINCT (coin_id, ts_ms)) AS n_repeated
FROM raw_prices GROUP BY _loaded_at

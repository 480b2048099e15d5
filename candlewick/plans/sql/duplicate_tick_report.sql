WITH d AS (
    SELECT coin_id, ts_ms, count(*) AS copies
    FROM raw_prices GROUP BY coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd, _loaded_at
),
i AS (SELECT coin_id, ts_ms, sum(copies) AS n, count(*) AS nd FROM d GROUP BY 1, 2)
SELECT coin_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_instants,
       count(*) FILTER (WHERE n > 1) AS n_repeated_instants, CAST(sum(n) - sum(nd) AS BIGINT) AS n_exact_copies
FROM i GROUP BY 1

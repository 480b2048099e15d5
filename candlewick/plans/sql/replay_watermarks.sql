WITH per_run AS (
    SELECT timezone('UTC', CAST(_loaded_at AS TIMESTAMPTZ)) AS loaded_at, coin_id,
           CAST(floor(max(ts_ms) / 1000) AS BIGINT) AS m
    FROM raw_prices GROUP BY 1, 2
),
runs AS (SELECT DISTINCT loaded_at FROM per_run),
firsts AS (SELECT coin_id, min(loaded_at) AS first_at FROM per_run GROUP BY 1)
SELECT r.loaded_at, f.coin_id,
       CAST(greatest(0, (SELECT max(p.m) FROM per_run p WHERE p.coin_id = f.coin_id AND p.loaded_at <= r.loaded_at))
            AS BIGINT) AS watermark_s
FROM runs r JOIN firsts f ON r.loaded_at >= f.first_at

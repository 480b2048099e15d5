WITH b AS (
    SELECT coin_id, CAST(floor(max(ts_ms) / 1000) AS BIGINT) AS w FROM raw_prices
    WHERE timezone('UTC', CAST(_loaded_at AS TIMESTAMPTZ)) >= TIMESTAMP '2026-07-25 00:00:00'
    GROUP BY 1
)
SELECT coalesce(s.coin_id, b.coin_id) AS coin_id,
       CAST(greatest(coalesce(s.watermark_s, 0), coalesce(b.w, 0)) AS BIGINT) AS watermark_s
FROM ingest_state s FULL OUTER JOIN b ON s.coin_id = b.coin_id

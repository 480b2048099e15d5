WITH p AS (
    SELECT t.coin_id, s.watermark_s,
           CASE WHEN s.watermark_s IS NOT NULL AND s.watermark_s <> 0 THEN s.watermark_s + 1
                ELSE 1785393000 - 7776000 END AS start
    FROM tracked_coins t LEFT JOIN ingest_state s ON t.coin_id = s.coin_id
)
SELECT coin_id, watermark_s, CAST(greatest(start, 1785393000 - 7776000) AS BIGINT) AS from_s,
       CAST(1785393000 AS BIGINT) AS to_s,
       CASE WHEN watermark_s IS NOT NULL AND watermark_s <> 0 THEN 'incremental' ELSE 'backfill' END AS mode,
       start < greatest(start, 1785393000 - 7776000) AS clamped
FROM p WHERE greatest(start, 1785393000 - 7776000) < 1785393000 - 3600

WITH logw AS (SELECT coin_id, CAST(floor(max(ts_ms) / 1000) AS BIGINT) AS w FROM raw_prices GROUP BY 1)
SELECT coalesce(s.coin_id, l.coin_id) AS coin_id, s.watermark_s AS saved_watermark_s, l.w AS log_watermark_s,
       CASE WHEN s.watermark_s IS NULL THEN 'missing_state' WHEN l.w IS NULL THEN 'no_data'
            WHEN s.watermark_s > l.w THEN 'ahead' WHEN s.watermark_s < l.w THEN 'behind' ELSE 'equal' END AS status
FROM ingest_state s FULL OUTER JOIN logw l ON s.coin_id = l.coin_id

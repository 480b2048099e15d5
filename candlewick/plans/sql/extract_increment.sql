WITH p AS (
    SELECT t.coin_id,
           greatest(CASE WHEN s.watermark_s IS NOT NULL AND s.watermark_s <> 0 THEN s.watermark_s + 1
                         ELSE 1785393000 - 7776000 END, 1785393000 - 7776000) AS from_s
    FROM tracked_coins t LEFT JOIN ingest_state s ON t.coin_id = s.coin_id
),
w AS (SELECT coin_id, from_s, 1785393000 AS to_s FROM p WHERE from_s < 1785393000 - 3600)
SELECT r.* FROM raw_prices r JOIN w ON r.coin_id = w.coin_id
WHERE floor(r.ts_ms / 1000) BETWEEN w.from_s AND w.to_s

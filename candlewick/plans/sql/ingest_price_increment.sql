-- uses: flat_chart
WITH p AS (
    SELECT t.coin_id,
           greatest(CASE WHEN s.watermark_s IS NOT NULL AND s.watermark_s <> 0 THEN s.watermark_s + 1
                         ELSE 1785393000 - 7776000 END, 1785393000 - 7776000) AS from_s
    FROM tracked_coins t LEFT JOIN ingest_state s ON t.coin_id = s.coin_id
),
w AS (SELECT coin_id, from_s, 1785393000 AS to_s FROM p WHERE from_s < 1785393000 - 3600),
b AS (
    SELECT f.coin_id, CAST(floor(max(f.ts_ms) / 1000) AS BIGINT) AS bw
    FROM flat_chart f JOIN w ON f.coin_id = w.coin_id
    WHERE floor(f.ts_ms / 1000) BETWEEN w.from_s AND w.to_s
    GROUP BY 1
)
SELECT coalesce(s.coin_id, b.coin_id) AS coin_id,
       CAST(greatest(coalesce(s.watermark_s, 0), coalesce(b.bw, 0)) AS BIGINT) AS watermark_s
FROM ingest_state s FULL OUTER JOIN b ON s.coin_id = b.coin_id

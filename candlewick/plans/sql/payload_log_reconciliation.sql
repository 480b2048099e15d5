-- uses: flat_chart
WITH landed AS (SELECT DISTINCT coin_id, ts_ms FROM raw_prices)
SELECT f.fetch_id, any_value(f.coin_id) AS coin_id, count(*) AS n_points, count(l.ts_ms) AS n_landed,
       count(*) - count(l.ts_ms) AS n_missing
FROM flat_chart f LEFT JOIN landed l ON f.coin_id = l.coin_id AND f.ts_ms = l.ts_ms
GROUP BY f.fetch_id

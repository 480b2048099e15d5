chart_pairs AS (
    SELECT p.fetch_id, p.coin_id, s.series, u.pos, u.pair
    FROM chart_payloads p,
         (VALUES ('prices'), ('market_caps'), ('total_volumes')) s(series),
         LATERAL (
             SELECT unnest(generate_series(1, len(arr))) AS pos, unnest(arr) AS pair
             FROM (SELECT CAST(json_extract(p.body, '$.' || s.series) AS DOUBLE[][]) AS arr)
         ) u
    WHERE json_valid(p.body) AND json_type(p.body) = 'OBJECT'
),
chart_last AS (
    SELECT fetch_id, coin_id, series, CAST(pair[1] AS BIGINT) AS ts_ms, arg_max(pair[2], pos) AS v
    FROM chart_pairs
    WHERE pair[1] IS NOT NULL
    GROUP BY ALL
),
flat_chart AS (
    SELECT p.fetch_id, p.coin_id, p.ts_ms, p.v AS price_usd, c.v AS market_cap_usd, vv.v AS volume_24h_usd
    FROM chart_last p
    LEFT JOIN chart_last c ON c.fetch_id = p.fetch_id AND c.ts_ms = p.ts_ms AND c.series = 'market_caps'
    LEFT JOIN chart_last vv ON vv.fetch_id = p.fetch_id AND vv.ts_ms = p.ts_ms AND vv.series = 'total_volumes'
    WHERE p.series = 'prices'
)

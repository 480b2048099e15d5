-- uses: candles
WITH early_staged AS (
    SELECT coin_id, price_at, price_usd, market_cap_usd, volume_24h_usd, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY coin_id, price_at ORDER BY loaded_at DESC) AS rn
        FROM valid_ticks WHERE loaded_at < TIMESTAMP '2026-07-15 00:00:00'
    )
    WHERE rn = 1
),
early_candles AS (
    SELECT coin_id, price_date, open_usd, high_usd, low_usd, close_usd, volume_usd, market_cap_usd, n_hourly_points,
           n_hourly_points >= 20 AS is_complete_day,
           close_usd / nullif(open_usd, 0) - 1 AS intraday_return,
           (high_usd - low_usd) / nullif(open_usd, 0) AS intraday_range_pct
    FROM (
        SELECT coin_id, CAST(price_at AS DATE) AS price_date,
               arg_min(price_usd, price_at) AS open_usd, max(price_usd) AS high_usd, min(price_usd) AS low_usd,
               arg_max(price_usd, price_at) AS close_usd,
               arg_max(volume_24h_usd, price_at) FILTER (WHERE volume_24h_usd IS NOT NULL) AS volume_usd,
               arg_max(market_cap_usd, price_at) FILTER (WHERE market_cap_usd IS NOT NULL) AS market_cap_usd,
               count(*) AS n_hourly_points
        FROM early_staged GROUP BY 1, 2
    )
),
bound AS (SELECT coalesce(max(price_date), DATE '1900-01-01') - INTERVAL 3 DAY AS start FROM early_candles),
recomputed AS (SELECT c.* FROM candles c, bound b WHERE c.price_date >= b.start)
SELECT * FROM recomputed
UNION ALL
SELECT e.* FROM early_candles e
WHERE NOT EXISTS (SELECT 1 FROM recomputed r WHERE r.coin_id = e.coin_id AND r.price_date = e.price_date)

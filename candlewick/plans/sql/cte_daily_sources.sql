-- uses: flat_chart, market_records
-- provides: prices_source, coins_source
daily_windows AS (
    SELECT coin_id, from_s, 1785393000 AS to_s FROM (
        SELECT t.coin_id,
               greatest(CASE WHEN s.watermark_s IS NOT NULL AND s.watermark_s <> 0 THEN s.watermark_s + 1
                             ELSE 1785393000 - 7776000 END, 1785393000 - 7776000) AS from_s
        FROM tracked_coins t LEFT JOIN ingest_state s ON t.coin_id = s.coin_id
    ) WHERE from_s < 1785393000 - 3600
),
daily_batch AS (
    SELECT coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd,
           '2026-07-30T06:30:00+00:00' AS _loaded_at
    FROM (
        SELECT f.*, row_number() OVER (PARTITION BY f.coin_id, f.ts_ms
            ORDER BY timezone('UTC', CAST(c.fetched_at AS TIMESTAMPTZ)) DESC, f.fetch_id DESC) AS rn
        FROM flat_chart f
        JOIN chart_payloads c ON c.fetch_id = f.fetch_id
        JOIN daily_windows w ON f.coin_id = w.coin_id
        WHERE floor(f.ts_ms / 1000) BETWEEN w.from_s AND w.to_s
    ) WHERE rn = 1
),
prices_source AS (
    SELECT coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd, _loaded_at FROM raw_prices
    UNION ALL SELECT * FROM daily_batch
),
daily_runs AS (
    SELECT CAST(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ)) AS DATE) AS run_date,
           strftime(min(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'
               AS _loaded_at
    FROM markets_payloads GROUP BY 1
),
coins_source AS (
    SELECT coin_id, symbol, name, market_cap_rank, circulating_supply, total_supply, ath, ath_date, _loaded_at
    FROM raw_coins
    UNION ALL
    SELECT m.coin_id, m.symbol, m.name, m.market_cap_rank, m.circulating_supply, m.total_supply, m.ath, m.ath_date,
           r._loaded_at
    FROM market_records m
    JOIN daily_runs r ON CAST(timezone('UTC', CAST(m.fetched_at AS TIMESTAMPTZ)) AS DATE) = r.run_date
)

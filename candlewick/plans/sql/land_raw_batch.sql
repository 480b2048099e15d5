-- uses: flat_chart
SELECT coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd, _loaded_at FROM raw_prices
UNION ALL
SELECT coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd, '2026-07-31T00:00:00+00:00' AS _loaded_at
FROM flat_chart

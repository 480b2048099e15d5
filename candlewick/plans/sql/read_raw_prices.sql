SELECT coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd, _loaded_at FROM raw_prices

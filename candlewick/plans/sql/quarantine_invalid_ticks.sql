SELECT coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd, _loaded_at,
       CASE WHEN price_usd IS NULL THEN 'null_price'
            WHEN isnan(price_usd) THEN 'nan_price'
            ELSE 'non_positive_price' END AS reason
FROM raw_prices
WHERE price_usd IS NULL OR isnan(price_usd) OR price_usd <= 0

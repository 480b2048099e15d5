-- uses: staged_prices
SELECT coin_id, price_at, price_usd, market_cap_usd, volume_24h_usd, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY price_at DESC) AS rn FROM staged_prices)
WHERE rn = 1

-- uses: valid_ticks
staged_prices AS (
    SELECT coin_id, price_at, price_usd, market_cap_usd, volume_24h_usd, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY coin_id, price_at ORDER BY loaded_at DESC) AS rn
        FROM valid_ticks
    )
    WHERE rn = 1
)

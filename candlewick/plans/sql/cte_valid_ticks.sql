-- uses: prices_source
valid_ticks AS (
    SELECT
        coin_id,
        ts_ms,
        make_timestamp(ts_ms * 1000) AS price_at,
        price_usd,
        market_cap_usd,
        volume_24h_usd,
        timezone('UTC', CAST(_loaded_at AS TIMESTAMPTZ)) AS loaded_at
    FROM prices_source
    WHERE price_usd IS NOT NULL AND NOT isnan(price_usd) AND price_usd > 0
)

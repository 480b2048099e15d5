-- uses: coins_source
staged_coins AS (
    SELECT
        coin_id,
        upper(symbol) AS symbol,
        name AS coin_name,
        CAST(market_cap_rank AS INTEGER) AS market_cap_rank,
        CAST(circulating_supply AS DOUBLE) AS circulating_supply,
        CAST(total_supply AS DOUBLE) AS total_supply,
        CAST(ath AS DOUBLE) AS ath_usd,
        timezone('UTC', TRY_CAST(ath_date AS TIMESTAMPTZ)) AS ath_at,
        timezone('UTC', TRY_CAST(_loaded_at AS TIMESTAMPTZ)) AS loaded_at
    FROM coins_source
)

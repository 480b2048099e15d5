-- uses: staged_coins
dim_coin AS (
    SELECT coin_id, symbol, coin_name, market_cap_rank, circulating_supply, total_supply, ath_usd, ath_at,
           loaded_at AS snapshot_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY loaded_at DESC) AS rn
        FROM staged_coins
    )
    WHERE rn = 1
)

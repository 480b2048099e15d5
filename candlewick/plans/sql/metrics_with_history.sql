-- uses: metrics, staged_coins
WITH one AS (
    SELECT *, row(symbol, coin_name, market_cap_rank, total_supply, ath_usd, ath_at) AS state
    FROM (SELECT DISTINCT ON (coin_id, loaded_at) * FROM staged_coins)
),
versions AS (
    SELECT * FROM (SELECT *, lag(state) OVER w AS earlier, lag(loaded_at) OVER w AS before FROM one WINDOW w AS (PARTITION BY coin_id ORDER BY loaded_at))
    WHERE before IS NULL OR state IS DISTINCT FROM earlier
)
SELECT m.*, v.symbol, v.coin_name, v.market_cap_rank, v.loaded_at AS valid_from
FROM metrics m ASOF LEFT JOIN versions v ON v.coin_id = m.coin_id AND (m.price_date + 1)::TIMESTAMP >= v.loaded_at

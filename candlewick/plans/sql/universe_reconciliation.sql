WITH ids AS (
    SELECT coin_id FROM tracked_coins UNION SELECT coin_id FROM ingest_state
    UNION SELECT coin_id FROM raw_prices UNION SELECT coin_id FROM raw_coins
)
SELECT coin_id,
       coin_id IN (SELECT coin_id FROM tracked_coins) AS is_tracked,
       coin_id IN (SELECT coin_id FROM ingest_state) AS has_state,
       coin_id IN (SELECT coin_id FROM raw_prices) AS has_prices,
       coin_id IN (SELECT coin_id FROM raw_coins) AS has_metadata
FROM ids

coins_source AS (SELECT * FROM raw_coins)

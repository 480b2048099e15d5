-- provides: coins_source
coins_source AS (SELECT * FROM checked_coins)

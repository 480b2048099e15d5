prices_source AS (SELECT * FROM raw_prices)

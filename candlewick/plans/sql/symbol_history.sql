-- uses: staged_coins
WITH one AS (
    SELECT coin_id, loaded_at, any_value(symbol) AS symbol, any_value(coin_name) AS coin_name
    FROM staged_coins GROUP BY 1, 2
),
p AS (
    SELECT coin_id, loaded_at AS changed_at,
           last_value(symbol IGNORE NULLS) OVER w AS old_symbol, symbol AS new_symbol,
           last_value(coin_name IGNORE NULLS) OVER w AS old_name, coin_name AS new_name
    FROM one
    WINDOW w AS (PARTITION BY coin_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM p
WHERE coalesce(trim(old_symbol) <> trim(new_symbol), false) OR coalesce(trim(old_name) <> trim(new_name), false)

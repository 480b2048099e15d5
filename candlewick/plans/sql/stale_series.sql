-- uses: staged_prices
WITH last AS (SELECT coin_id, max(price_at) AS last_tick_at FROM staged_prices GROUP BY 1),
as_of_t AS (SELECT max(price_at) AS as_of FROM staged_prices)
SELECT t.coin_id, l.last_tick_at,
       CAST(floor(epoch_us(a.as_of - l.last_tick_at) / 3600000000) AS BIGINT) AS hours_behind
FROM tracked_coins t LEFT JOIN last l ON t.coin_id = l.coin_id, as_of_t a
WHERE l.last_tick_at IS NULL OR l.last_tick_at < a.as_of - INTERVAL 24 HOUR

-- uses: staged_prices
SELECT coin_id, started_at, ended_at, n_ticks,
       CAST(floor((epoch_ms(started_at) - lag(epoch_ms(ended_at)) OVER (PARTITION BY coin_id ORDER BY started_at)) / 1000) AS BIGINT) AS outage_s
FROM (
    SELECT coin_id, run, min(price_at) AS started_at, max(price_at) AS ended_at, count(*) AS n_ticks
    FROM (
        SELECT coin_id, price_at, count(*) FILTER (WHERE pause > 7200000) OVER (PARTITION BY coin_id ORDER BY price_at) AS run
        FROM (SELECT *, epoch_ms(price_at) - lag(epoch_ms(price_at)) OVER (PARTITION BY coin_id ORDER BY price_at) AS pause FROM staged_prices)
    )
    GROUP BY coin_id, run
)

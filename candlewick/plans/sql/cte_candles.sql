-- uses: staged_prices
candles AS (
    SELECT
        coin_id,
        price_date,
        open_usd,
        high_usd,
        low_usd,
        close_usd,
        volume_usd,
        market_cap_usd,
        n_hourly_points,
        n_hourly_points >= 20 AS is_complete_day,
        close_usd / nullif(open_usd, 0) - 1 AS intraday_return,
        (high_usd - low_usd) / nullif(open_usd, 0) AS intraday_range_pct
    FROM (
        SELECT
            coin_id,
            CAST(price_at AS DATE) AS price_date,
            arg_min(price_usd, price_at) AS open_usd,
            max(price_usd) AS high_usd,
            min(price_usd) AS low_usd,
            arg_max(price_usd, price_at) AS close_usd,
            arg_max(volume_24h_usd, price_at) FILTER (WHERE volume_24h_usd IS NOT NULL) AS volume_usd,
            arg_max(market_cap_usd, price_at) FILTER (WHERE market_cap_usd IS NOT NULL) AS market_cap_usd,
            count(*) AS n_hourly_points
        FROM staged_prices
        GROUP BY 1, 2
    )
)

-- uses: candles
metrics AS (
    SELECT
        coin_id,
        price_date,
        close_usd,
        volume_usd,
        market_cap_usd,
        daily_return,
        daily_log_return,
        avg(close_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7d,
        avg(close_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30d,
        stddev_samp(daily_log_return) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
            * sqrt(365) AS volatility_7d_ann,
        stddev_samp(daily_log_return) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
            * sqrt(365) AS volatility_30d_ann,
        close_usd / nullif(max(close_usd) OVER (PARTITION BY coin_id ORDER BY price_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS drawdown_from_peak
    FROM (
        SELECT
            coin_id, price_date, close_usd, volume_usd, market_cap_usd,
            close_usd / nullif(lag(close_usd) OVER w, 0) - 1 AS daily_return,
            ln(close_usd / nullif(lag(close_usd) OVER w, 0)) AS daily_log_return
        FROM candles
        WHERE is_complete_day
        WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
    )
)

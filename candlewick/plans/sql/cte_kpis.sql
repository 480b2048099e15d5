-- uses: metrics
kpis AS (
    SELECT coin_id, price_date, close_usd, daily_return, volatility_30d_ann, drawdown_from_peak, volume_usd
    FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY price_date DESC) AS rn FROM metrics)
    WHERE rn = 1
)

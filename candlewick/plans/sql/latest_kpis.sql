-- uses: kpis
SELECT *,
       format('{:,.2f}', close_usd) AS close_text,
       CASE WHEN daily_return IS NULL THEN NULL ELSE format('{:+.2f}%', daily_return * 100) END AS return_text,
       CASE WHEN volatility_30d_ann IS NULL THEN '–' ELSE format('{:.1f}%', volatility_30d_ann * 100) END
           AS volatility_text,
       format('{:.1f}%', drawdown_from_peak * 100) AS drawdown_text,
       CASE WHEN volume_usd IS NULL THEN NULL ELSE format('{:,.0f}', volume_usd) END AS volume_text
FROM kpis

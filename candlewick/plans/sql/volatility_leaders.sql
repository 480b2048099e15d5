-- uses: kpis
SELECT CAST(row_number() OVER (ORDER BY volatility_30d_ann DESC, coin_id) AS INTEGER) AS place,
       coin_id, price_date, volatility_30d_ann, drawdown_from_peak
FROM kpis WHERE volatility_30d_ann IS NOT NULL
ORDER BY volatility_30d_ann DESC, coin_id
LIMIT 10

-- uses: metrics
SELECT c.coin_id, c.price_date, c.open_usd, c.high_usd, c.low_usd, c.close_usd,
       m.ma_7d, m.ma_30d, m.volatility_7d_ann, m.volatility_30d_ann, m.drawdown_from_peak
FROM candles c JOIN metrics m USING (coin_id, price_date)
WHERE c.is_complete_day
ORDER BY c.coin_id, c.price_date

-- uses: candles, replayed_candles
SELECT coalesce(k.coin_id, f.coin_id) AS coin_id, coalesce(k.price_date, f.price_date) AS price_date,
       k.close_usd AS kept_close, f.close_usd AS full_close,
       k.n_hourly_points AS kept_points, f.n_hourly_points AS full_points
FROM replayed_candles k
FULL OUTER JOIN candles f ON k.coin_id = f.coin_id AND k.price_date = f.price_date
WHERE k.coin_id IS NULL OR f.coin_id IS NULL
   OR k.open_usd IS DISTINCT FROM f.open_usd OR k.high_usd IS DISTINCT FROM f.high_usd
   OR k.low_usd IS DISTINCT FROM f.low_usd OR k.close_usd IS DISTINCT FROM f.close_usd
   OR k.volume_usd IS DISTINCT FROM f.volume_usd OR k.market_cap_usd IS DISTINCT FROM f.market_cap_usd
   OR k.n_hourly_points IS DISTINCT FROM f.n_hourly_points OR k.is_complete_day IS DISTINCT FROM f.is_complete_day
   OR k.intraday_return IS DISTINCT FROM f.intraday_return OR k.intraday_range_pct IS DISTINCT FROM f.intraday_range_pct

-- uses: staged_prices
SELECT h.coin_id, h.hour_at, t.price_usd, CAST(floor((epoch_ms(h.hour_at) - epoch_ms(t.price_at)) / 1000) AS BIGINT) AS age_s
FROM (
    SELECT coin_id, unnest(generate_series(
        to_timestamp(ceil(epoch_ms(min(price_at)) / 3600000.0) * 3600)::TIMESTAMP,
        to_timestamp(floor(epoch_ms(max(price_at)) / 3600000.0) * 3600)::TIMESTAMP, INTERVAL 1 HOUR)) AS hour_at
    FROM staged_prices GROUP BY coin_id
) h ASOF JOIN (SELECT coin_id, price_at::TIMESTAMP AS price_at, price_usd FROM staged_prices) t
  ON h.coin_id = t.coin_id AND h.hour_at >= t.price_at

SELECT coin_id, CAST(floor(max(ts_ms) / 1000) AS BIGINT) AS watermark_s FROM raw_prices GROUP BY 1

WITH r AS (
    SELECT timezone('UTC', CAST(_loaded_at AS TIMESTAMPTZ)) AS loaded_at, coin_id,
           CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date
    FROM raw_prices
)
SELECT loaded_at, count(*) AS n_rows, count(DISTINCT coin_id) AS n_coins, min(event_date) AS min_event_date,
       CAST(max(CAST(loaded_at AS DATE) - event_date) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - event_date > 3) AS n_lag_over_3
FROM r GROUP BY 1

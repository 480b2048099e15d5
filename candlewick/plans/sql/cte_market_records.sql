market_records AS (
    SELECT fetch_id, fetched_at, r->>'id' AS coin_id, r->>'symbol' AS symbol, r->>'name' AS name,
           CAST(round(TRY_CAST(r->>'market_cap_rank' AS DOUBLE)) AS BIGINT) AS market_cap_rank,
           TRY_CAST(r->>'circulating_supply' AS DOUBLE) AS circulating_supply,
           TRY_CAST(r->>'total_supply' AS DOUBLE) AS total_supply,
           TRY_CAST(r->>'ath' AS DOUBLE) AS ath,
           r->>'ath_date' AS ath_date
    FROM (
        SELECT fetch_id, fetched_at, unnest(CAST(body AS JSON[])) AS r
        FROM markets_payloads
        WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    )
)

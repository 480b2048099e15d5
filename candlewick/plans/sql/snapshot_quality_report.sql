WITH d AS (
    SELECT coin_id, symbol, market_cap_rank, _loaded_at, count(*) AS copies
    FROM raw_coins GROUP BY ALL
)
SELECT timezone('UTC', CAST(_loaded_at AS TIMESTAMPTZ)) AS loaded_at, CAST(sum(copies) AS BIGINT) AS n_rows,
       count(DISTINCT coin_id) AS n_coins,
       CAST(coalesce(sum(copies) FILTER (WHERE symbol IS NULL), 0) AS BIGINT) AS n_null_symbol,
       CAST(coalesce(sum(copies) FILTER (WHERE regexp_matches(symbol, '^\s|\s$')), 0) AS BIGINT) AS n_padded_symbol,
       CAST(coalesce(sum(copies) FILTER (WHERE market_cap_rank IS NULL), 0) AS BIGINT) AS n_null_rank,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeated_rows
FROM d GROUP BY 1

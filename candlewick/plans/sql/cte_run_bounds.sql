-- uses: valid_ticks
run_bounds AS (
    SELECT r.loaded_at,
           (SELECT max(CAST(v.price_at AS DATE)) FROM valid_ticks v WHERE v.loaded_at < r.loaded_at) AS bound_date
    FROM (SELECT DISTINCT timezone('UTC', CAST(_loaded_at AS TIMESTAMPTZ)) AS loaded_at FROM prices_source) r
)

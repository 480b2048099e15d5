-- uses: correlations
latest_pairs AS (
    SELECT price_date, base_coin_id AS coin_a, quote_coin_id AS coin_b, corr_30d, n_obs
    FROM correlations WHERE price_date = (SELECT max(price_date) FROM correlations)
    UNION ALL
    SELECT price_date, quote_coin_id AS coin_a, base_coin_id AS coin_b, corr_30d, n_obs
    FROM correlations WHERE price_date = (SELECT max(price_date) FROM correlations)
)

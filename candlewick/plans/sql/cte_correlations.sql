-- uses: metrics
correlations AS (
    SELECT
        base_coin_id,
        quote_coin_id,
        price_date,
        CASE WHEN c IS NULL OR isnan(c) THEN NULL ELSE least(greatest(c, -1.0), 1.0) END AS corr_30d,
        n_obs
    FROM (
        SELECT
            base_coin_id, quote_coin_id, price_date,
            covar_samp(base_return, quote_return) OVER f
                / nullif(stddev_samp(base_return) OVER f * stddev_samp(quote_return) OVER f, 0) AS c,
            count(*) OVER f AS n_obs
        FROM (
            SELECT a.coin_id AS base_coin_id, b.coin_id AS quote_coin_id, a.price_date,
                   a.daily_log_return AS base_return, b.daily_log_return AS quote_return
            FROM metrics a
            JOIN metrics b ON a.price_date = b.price_date AND a.coin_id < b.coin_id
            WHERE a.daily_log_return IS NOT NULL AND b.daily_log_return IS NOT NULL
        )
        WINDOW f AS (PARTITION BY base_coin_id, quote_coin_id ORDER BY price_date
                     ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
    )
    WHERE n_obs >= 15
)

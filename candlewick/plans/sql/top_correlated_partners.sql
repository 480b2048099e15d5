-- uses: latest_pairs
SELECT coin_a, partner_rank, coin_b, corr_30d, n_obs FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY coin_a ORDER BY corr_30d DESC, coin_b) AS INTEGER)
        AS partner_rank
    FROM latest_pairs WHERE corr_30d IS NOT NULL
) WHERE partner_rank <= 5

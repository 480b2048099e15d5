-- uses: correlations, dim_coin
SELECT c.* FROM correlations c
WHERE c.base_coin_id IN (SELECT coin_id FROM dim_coin WHERE market_cap_rank <= 50)
  AND c.quote_coin_id IN (SELECT coin_id FROM dim_coin WHERE market_cap_rank <= 50)

-- uses: metrics, dim_coin
SELECT m.*, d.symbol, d.coin_name, d.market_cap_rank
FROM metrics m LEFT JOIN dim_coin d USING (coin_id)

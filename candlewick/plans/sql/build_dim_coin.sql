-- uses: dim_coin
SELECT * FROM dim_coin

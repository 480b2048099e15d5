-- uses: staged_coins
SELECT * FROM staged_coins

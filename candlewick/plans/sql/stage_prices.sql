-- uses: staged_prices
SELECT * FROM staged_prices

-- uses: flat_chart
SELECT * FROM flat_chart

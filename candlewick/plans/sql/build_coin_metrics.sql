-- uses: metrics
SELECT * FROM metrics

-- uses: latest_pairs
SELECT * FROM latest_pairs

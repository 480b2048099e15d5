-- uses: candles
SELECT * FROM candles WHERE coin_id = 'quorvanta' AND is_complete_day

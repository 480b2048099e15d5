-- uses: replayed_candles
SELECT * FROM replayed_candles

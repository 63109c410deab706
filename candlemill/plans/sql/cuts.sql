-- reads: newest_candles
SELECT symbol, min(ts) AS cut_ts FROM newest_candles GROUP BY symbol

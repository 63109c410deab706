-- reads: counted_ticks=valid_ticks, tick_candles
SELECT * FROM tick_candles QUALIFY ts = max(ts) OVER (PARTITION BY symbol)

-- reads: counted_ticks=valid_ticks, tick_candles
SELECT * EXCLUDE (last_tick_ts) FROM tick_candles

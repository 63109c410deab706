-- reads: counted_ticks=timely_ticks, tick_candles
SELECT * EXCLUDE (last_tick_ts)
FROM tick_candles
WHERE ts + INTERVAL 3 HOUR <= (SELECT least(max(ts), max(received_at)) FROM timely_ticks)

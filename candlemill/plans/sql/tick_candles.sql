-- The hourly candles of the table that the caller provides as "counted_ticks".
SELECT symbol, hour AS ts, max(tick_ts) AS last_tick_ts,
       first(price ORDER BY tick_ts, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY tick_ts, tick_id) AS close_price,
       sum(quantity) AS volume, count(*) AS tick_count
FROM (SELECT * RENAME (ts AS tick_ts), date_trunc('hour', ts) AS hour FROM counted_ticks)
GROUP BY symbol, hour

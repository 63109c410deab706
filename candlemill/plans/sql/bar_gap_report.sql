-- reads: stitch_live_history
SELECT a.symbol, a.ts AS before_ts, b.ts AS after_ts,
       (ceil(epoch(b.ts) / 3600) - floor(epoch(a.ts) / 3600) - 1)::BIGINT AS missing_hours,
       a.origin = 'history' AND b.origin = 'live' AS at_seam,
       b.open_price / a.close_price - 1 AS price_jump
FROM stitch_live_history a
JOIN stitch_live_history b ON b.symbol = a.symbol AND b.bar_index = a.bar_index + 1
WHERE b.ts > a.ts + INTERVAL 1 HOUR

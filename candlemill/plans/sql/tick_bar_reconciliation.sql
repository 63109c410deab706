-- reads: hourly_bars, stitch_live_history
SELECT c.symbol, c.ts, c.tick_count, b.symbol IS NOT NULL AS has_bar,
       if(b.symbol IS NULL, NULL, (
           SELECT count(*) FROM valid_ticks t
           WHERE t.symbol = c.symbol AND date_trunc('hour', t.ts) = c.ts
             AND (t.price < b.low_price OR t.price > b.high_price)
       )) AS ticks_outside,
       c.close_price / b.close_price - 1 AS close_gap,
       c.volume / nullif(b.volume, 0) AS volume_share
FROM hourly_bars c LEFT JOIN stitch_live_history b ON b.symbol = c.symbol AND b.ts = c.ts

-- reads: stitch_live_history
WITH of_history AS (
    SELECT symbol,
           count(*) FILTER (cut_ts IS NULL OR b.ts < cut_ts) AS kept,
           count(c.volume) AS replaced,
           count(*) FILTER (b.ts >= cut_ts AND c.volume IS NULL) AS lost,
           count(c.volume) FILTER (
               (b.open_price, b.high_price, b.low_price, b.close_price, b.volume)
               <> (c.open_price, c.high_price, c.low_price, c.close_price, c.volume)) AS changed
    FROM clean_bar_series b
    LEFT JOIN newest_candles c USING (symbol, ts)
    LEFT JOIN cuts USING (symbol)
    GROUP BY symbol
), of_stitched AS (
    SELECT symbol, count(*) FILTER (origin = 'live') AS live, max(ts) AS newest_ts
    FROM stitch_live_history
    GROUP BY symbol
)
SELECT symbol,
       CASE WHEN worked IS NULL THEN 'none' WHEN NOT worked THEN 'failed'
            WHEN live > 0 THEN 'ok' ELSE 'empty' END AS fetch_state,
       cut_ts, coalesce(live, 0) AS live_bars, coalesce(kept, 0) AS kept_bars,
       coalesce(replaced, 0) AS replaced_bars, coalesce(lost, 0) AS lost_bars,
       coalesce(changed, 0) AS changed_bars, newest_ts,
       newest_ts IS NULL OR newest_ts < TIMESTAMPTZ '2025-03-13 23:00:00+00' AS is_stale
FROM (SELECT symbol FROM clean_bar_series UNION SELECT symbol FROM fetches)
LEFT JOIN (FROM fetches WHERE is_newest) USING (symbol)
LEFT JOIN cuts USING (symbol)
LEFT JOIN of_history USING (symbol)
LEFT JOIN of_stitched USING (symbol)

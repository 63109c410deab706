-- reads: clean_bar_series
WITH loads AS (
    SELECT l.symbol, l.ts,
           l.ts < max(l.ts) OVER (PARTITION BY l.symbol ORDER BY load_id) AS is_late,
           (l.open_price, l.high_price, l.low_price, l.close_price, l.volume)
               <> (b.open_price, b.high_price, b.low_price, b.close_price, b.volume) AS differs
    FROM valid_loads l JOIN clean_bar_series b USING (symbol, ts)
), of_loads AS (
    SELECT symbol, count(*) AS valid, count(*) FILTER (is_late) AS late,
           count(DISTINCT ts) FILTER (differs) AS revised
    FROM loads
    GROUP BY symbol
), of_bars AS (
    SELECT symbol, count(*) AS bars,
           count(*) FILTER (least(open_price, close_price, high_price) < low_price
                            OR greatest(open_price, close_price) > high_price) AS inconsistent,
           count(*) FILTER (ts <> date_trunc('hour', ts)) AS off_hour,
           count(*) FILTER (ts >= TIMESTAMPTZ '2025-03-14 00:00:00+00') AS future
    FROM clean_bar_series
    GROUP BY symbol
)
SELECT symbol, raw_rows, raw_rows - coalesce(valid, 0) AS invalid_rows,
       coalesce(valid - bars, 0) AS replaced_rows, coalesce(bars, 0) AS bar_count,
       coalesce(late, 0) AS late_rows, coalesce(revised, 0) AS revised_bars,
       coalesce(inconsistent, 0) AS inconsistent_bars, coalesce(off_hour, 0) AS off_hour_bars,
       coalesce(future, 0) AS future_bars
FROM (SELECT symbol, count(*) AS raw_rows FROM bar_history GROUP BY symbol)
LEFT JOIN of_loads USING (symbol)
LEFT JOIN of_bars USING (symbol)

-- reads: clean_bar_series
SELECT symbol, interval_hours, period AS ts,
       arg_min(open_price, bar_ts) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, bar_ts) AS close_price,
       sum(volume) AS volume, count(*) AS bar_count,
       count(*) FILTER (bar_ts = date_trunc('hour', bar_ts)) = interval_hours AS is_complete
FROM (
    SELECT * RENAME (ts AS bar_ts), time_bucket(to_hours(interval_hours), ts) AS period
    FROM (SELECT *, unnest([4, 24]) AS interval_hours FROM clean_bar_series)
)
GROUP BY symbol, interval_hours, period

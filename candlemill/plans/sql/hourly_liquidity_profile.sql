-- reads: clean_bar_series
SELECT symbol, hour(ts)::INTEGER AS hour_of_day, count(*) AS bar_count, avg(volume) AS mean_volume,
       sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY symbol), 0) AS volume_share,
       avg(abs(high_price - low_price) / close_price) AS mean_range
FROM clean_bar_series
GROUP BY symbol, hour_of_day

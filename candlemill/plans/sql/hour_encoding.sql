-- reads: bars=clean_bar_series, windowed_values
SELECT symbol, ts, hour_of_day, hour_sin, hour_cos FROM windowed_values

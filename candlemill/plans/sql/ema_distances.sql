-- reads: bars=clean_bar_series, indicator_values
SELECT symbol, ts, ema_9, ema_21, ema_200, dist_ema9, dist_ema21 FROM indicator_values

-- reads: bars=clean_bar_series, indicator_values
SELECT symbol, ts, macd, macd_histogram FROM indicator_values

-- reads: bars=clean_bar_series, indicator_values
SELECT symbol, ts, rsi_14 FROM indicator_values

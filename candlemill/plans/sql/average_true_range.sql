-- reads: bars=clean_bar_series, windowed_values
SELECT symbol, ts, true_range, atr_14, atr_pct FROM windowed_values

-- reads: bars=clean_bar_series, windowed_values
SELECT symbol, ts, obv FROM windowed_values

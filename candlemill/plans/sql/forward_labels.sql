-- reads: bars=clean_bar_series, windowed_values
SELECT symbol, ts, close_price, future_close, target FROM windowed_values

-- reads: bars=clean_bar_series, windowed_values
SELECT symbol, ts, close_price, return_1h, roc_4h, roc_24h FROM windowed_values

-- reads: bars=clean_bar_series, filled_returns
SELECT symbol, ts, spy_return, dxy_return FROM filled_returns

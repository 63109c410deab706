-- reads: bars=clean_bar_series, windowed_values
SELECT symbol, ts, rolling_high, rolling_low, fib_support, fib_resistance, dist_to_golden_pocket
FROM windowed_values

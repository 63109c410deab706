-- reads: candles=hourly_bars, bars=numbered_candles, windowed_values
SELECT symbol, ts, bar_index + 1 AS bar_count, close_price, return_1h, atr_pct, dist_to_golden_pocket
FROM windowed_values
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)

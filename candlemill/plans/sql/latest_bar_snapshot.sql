-- reads: bars=stitch_live_history, indicator_values
SELECT symbol, ts, origin, close_price, high_price, low_price, atr_14, ema_200,
       bar_index + 1 AS bar_count
FROM indicator_values
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)

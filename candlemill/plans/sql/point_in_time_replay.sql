-- reads: bars=series_per_fetch, indicator_values
SELECT fetch_id, fetches.symbol, used_live, bar_index + 1 AS bar_count, ts, close_price, ema_200,
       atr_14, rsi_14, obv, macd_histogram, dist_to_golden_pocket
FROM indicator_values JOIN fetches ON fetch_id = indicator_values.symbol
QUALIFY ts = max(ts) OVER (PARTITION BY fetch_id)

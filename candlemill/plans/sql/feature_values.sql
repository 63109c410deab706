-- The features of the table that the caller provides as "bars".
-- reads: indicator_values, filled_returns
SELECT symbol, ts, open_price, high_price, low_price, close_price, volume,
       return_1h, dist_ema9, dist_ema21, roc_4h, roc_24h, atr_pct, hour_sin, hour_cos,
       spy_return, dxy_return, dist_to_golden_pocket, rsi_14, obv, macd, macd_histogram,
       atr_14, ema_200
FROM indicator_values JOIN filled_returns USING (symbol, ts)

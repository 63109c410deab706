-- reads: split_rows
SELECT symbol, ts, split, target, unnest(range(15))::INTEGER AS feature_index,
       unnest(['return_1h', 'dist_ema9', 'dist_ema21', 'roc_4h', 'roc_24h', 'atr_pct', 'hour_sin',
               'hour_cos', 'spy_return', 'dxy_return', 'dist_to_golden_pocket', 'rsi_14', 'obv',
               'macd', 'macd_histogram']) AS feature_name,
       unnest([return_1h, dist_ema9, dist_ema21, roc_4h, roc_24h, atr_pct, hour_sin,
               hour_cos, spy_return, dxy_return, dist_to_golden_pocket, rsi_14, obv,
               macd, macd_histogram]) AS x
FROM split_rows

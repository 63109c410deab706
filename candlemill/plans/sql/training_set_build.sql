-- reads: scaled_values
SELECT symbol, ts, split, z[1] AS return_1h, z[2] AS dist_ema9, z[3] AS dist_ema21, z[4] AS roc_4h,
       z[5] AS roc_24h, z[6] AS atr_pct, z[7] AS hour_sin, z[8] AS hour_cos, z[9] AS spy_return,
       z[10] AS dxy_return, z[11] AS dist_to_golden_pocket, z[12] AS rsi_14, z[13] AS obv,
       z[14] AS macd, z[15] AS macd_histogram, target
FROM (
    SELECT symbol, ts, split, target, list(z ORDER BY feature_index) AS z
    FROM scaled_values
    GROUP BY symbol, ts, split, target
)

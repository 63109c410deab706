-- reads: scaler_statistics
SELECT symbol, ts, split, target, feature_index, feature_name, (x - mean_value) / deviation AS z
FROM split_values JOIN scaler_statistics USING (symbol, feature_index, feature_name)

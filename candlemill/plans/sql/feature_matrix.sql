-- reads: split_values
SELECT symbol, ts, list(x ORDER BY feature_index) AS features, target
FROM split_values
GROUP BY symbol, ts, target

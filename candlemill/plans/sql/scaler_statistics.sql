-- reads: split_values
SELECT symbol, feature_index, feature_name, count(*) AS train_rows, avg(x) AS mean_value,
       if(min(x) = max(x) OR stddev_pop(x) < 1e-12, 1, stddev_pop(x)) AS deviation
FROM split_values
WHERE split = 'train'
GROUP BY symbol, feature_index, feature_name

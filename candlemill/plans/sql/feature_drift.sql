-- reads: scaled_values
SELECT symbol, feature_name, count(*) AS test_rows, avg(z) AS mean_shift,
       stddev_pop(z) AS spread_ratio,
       count(*) FILTER (z < lowest - 1e-6 OR z > highest + 1e-6) AS outside_rows
FROM scaled_values
JOIN (
    SELECT symbol, feature_name, min(z) AS lowest, max(z) AS highest
    FROM scaled_values
    WHERE split = 'train'
    GROUP BY symbol, feature_name
) USING (symbol, feature_name)
WHERE split = 'test'
GROUP BY symbol, feature_name

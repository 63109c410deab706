-- reads: feature_table_build
SELECT *,
       if(row_number() OVER (PARTITION BY symbol ORDER BY ts)
          <= floor(0.85 * count(*) OVER (PARTITION BY symbol)), 'train', 'test') AS split
FROM (SELECT * FROM feature_table_build WHERE COLUMNS(*) IS NOT NULL)
JOIN (SELECT symbol, ts, future_ts, target FROM windowed_values) USING (symbol, ts)
WHERE future_ts IS NOT NULL

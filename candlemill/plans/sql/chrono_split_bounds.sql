-- reads: split_rows
SELECT symbol, count(*) AS bar_count, count(split) AS complete_rows,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       min(ts) FILTER (split = 'train') AS train_start, max(ts) FILTER (split = 'train') AS train_end,
       min(ts) FILTER (split = 'test') AS test_start, max(ts) FILTER (split = 'test') AS test_end
FROM stitch_live_history LEFT JOIN split_rows USING (symbol, ts)
GROUP BY symbol

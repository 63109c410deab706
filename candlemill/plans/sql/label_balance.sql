-- reads: forward_labels
SELECT symbol, date_trunc('month', ts)::DATE AS month_start, count(*) AS labelled_rows,
       count(*) FILTER (target = 1) AS up_rows,
       count(*) FILTER (target = 0 AND future_close >= close_price * 0.999::DOUBLE) AS flat_rows,
       count(*) FILTER (future_close < close_price * 0.999::DOUBLE) AS down_rows,
       avg(target) AS up_share
FROM forward_labels
WHERE future_close IS NOT NULL
GROUP BY symbol, month_start

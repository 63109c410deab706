-- reads: signal_log_ingest, forward_labels
WITH calls AS (
    SELECT * FROM signal_log_ingest
    WHERE is_valid
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY symbol, run_ts) AND prediction <> 'NONE'
)
SELECT calls.symbol, prediction, count(*) AS signal_count, count(future_close) AS resolved_count,
       count(*) FILTER ((future_close > price * 1.001::DOUBLE) = (prediction = 'LONG')) AS hit_count,
       hit_count / nullif(resolved_count, 0) AS hit_rate,
       avg((future_close / price - 1) * if(prediction = 'LONG', 1, -1)) AS mean_gain
FROM calls LEFT JOIN forward_labels b ON b.symbol = calls.symbol AND b.ts = bar_ts
GROUP BY calls.symbol, prediction

-- reads: log_records
SELECT * FROM log_records QUALIFY ts = max(ts) OVER (PARTITION BY symbol)

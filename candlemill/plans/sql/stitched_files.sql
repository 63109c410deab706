-- reads: history_csv_ingest, cuts
SELECT * EXCLUDE (file_id, cut_ts), 'history' AS origin
FROM history_csv_ingest LEFT JOIN cuts USING (symbol)
WHERE cut_ts IS NULL OR ts < cut_ts
UNION ALL
SELECT *, 'live' FROM newest_candles

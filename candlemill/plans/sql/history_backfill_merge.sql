-- reads: clean_bar_series, history_csv_ingest
SELECT new.* EXCLUDE (file_id),
       CASE WHEN old.symbol IS NULL THEN 'inserted'
            WHEN (old.open_price, old.high_price, old.low_price, old.close_price, old.volume)
               = (new.open_price, new.high_price, new.low_price, new.close_price, new.volume)
            THEN 'same' ELSE 'updated' END AS change_kind
FROM history_csv_ingest new
LEFT JOIN clean_bar_series old ON old.symbol = new.symbol AND old.ts = new.ts
UNION ALL
SELECT * EXCLUDE (bar_index), 'kept'
FROM clean_bar_series ANTI JOIN history_csv_ingest USING (symbol, ts)

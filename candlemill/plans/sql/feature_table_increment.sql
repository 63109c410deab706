-- reads: feature_table_build
SELECT symbol, ts,
       CASE WHEN bar_index IS NULL THEN 'insert' WHEN close_price IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       * EXCLUDE (symbol, ts, open_price, high_price, low_price, volume, bar_index, cut_ts)
FROM (
    FROM feature_table_build
    FULL JOIN (SELECT symbol, ts, bar_index FROM clean_bar_series) USING (symbol, ts)
)
JOIN cuts USING (symbol)
WHERE ts >= cut_ts

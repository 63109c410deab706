-- reads: clean_bar_series, cuts
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_index
FROM (
    SELECT * EXCLUDE (bar_index, cut_ts), 'history' AS origin
    FROM clean_bar_series LEFT JOIN cuts USING (symbol)
    WHERE cut_ts IS NULL OR ts < cut_ts
    UNION ALL
    SELECT *, 'live' FROM newest_candles
)

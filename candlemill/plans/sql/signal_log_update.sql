-- reads: newest_records
WITH kept AS (
    SELECT *
    FROM (
        SELECT *, false AS is_new FROM signal_log
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM newest_records
    )
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY is_new DESC, entry_id DESC) <= 100
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY is_new, entry_id)::INTEGER AS line_no,
       time_label, price, prediction, confidence, high_price, low_price, is_new
FROM kept

-- reads: valid_loads
SELECT * EXCLUDE (load_id), row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_index
FROM (SELECT * FROM valid_loads QUALIFY load_id = max(load_id) OVER (PARTITION BY symbol, ts))

-- reads: valid_loads
SELECT * EXCLUDE (load_id)
FROM valid_loads
QUALIFY coalesce(ts > max(ts) OVER (
    PARTITION BY symbol ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)

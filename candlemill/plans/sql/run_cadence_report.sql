-- reads: signal_log_ingest
WITH runs AS (
    SELECT *, date_diff('minute', lag(run_ts) OVER (PARTITION BY symbol ORDER BY run_ts), run_ts) AS gap
    FROM (SELECT DISTINCT symbol, run_ts, bar_ts FROM signal_log_ingest WHERE run_ts IS NOT NULL)
)
SELECT symbol, count(*) AS run_count, min(run_ts) AS first_run, max(run_ts) AS last_run,
       min(gap) AS min_gap, median(gap) AS median_gap, avg(gap) AS mean_gap, max(gap) AS max_gap,
       date_diff('hour', min(bar_ts), max(bar_ts)) + 1 - count(DISTINCT bar_ts) AS missed_hours
FROM runs
GROUP BY symbol

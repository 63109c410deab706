-- reads: bracket_outcomes
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT *,
           (SELECT min(n.ts) FROM bracket_outcomes n WHERE n.symbol = s.symbol AND n.ts >= s.exit_ts)
               AS next_ts
    FROM bracket_outcomes s
), chain AS (
    (SELECT * FROM linked QUALIFY ts = min(ts) OVER (PARTITION BY symbol))
    UNION ALL
    SELECT n.* FROM chain c JOIN linked n ON n.symbol = c.symbol AND n.ts = c.next_ts
)
SELECT symbol, row_number() OVER so_far AS trade_no, ts, prediction, outcome, exit_ts,
       (SELECT count(*) FROM bracket_outcomes s
        WHERE s.symbol = c.symbol AND s.ts > c.ts AND (c.next_ts IS NULL OR s.ts < c.next_ts))
           AS skipped_signals,
       (sum(CASE outcome WHEN 'target' THEN 1 WHEN 'stop' THEN -0.5 ELSE 0 END) OVER so_far)::DOUBLE
           AS running_points
FROM chain c
WINDOW so_far AS (PARTITION BY symbol ORDER BY ts)

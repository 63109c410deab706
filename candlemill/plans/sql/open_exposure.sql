-- reads: bracket_outcomes, order_intents
WITH positions AS (
    SELECT symbol, ts AS opened, exit_ts AS closed
    FROM bracket_outcomes SEMI JOIN (FROM order_intents WHERE leg = 1) USING (symbol, ts)
), times AS (
    SELECT opened AS ts FROM positions UNION SELECT closed FROM positions
)
SELECT ts, count(*) FILTER (opened = ts) AS opened_count, count(*) FILTER (closed = ts) AS closed_count,
       count(*) FILTER (closed IS NULL OR closed > ts) AS open_positions,
       count(DISTINCT symbol) FILTER (closed IS NULL OR closed > ts) AS open_symbols,
       100 * open_positions AS nominal_exposure
FROM times JOIN positions ON opened <= ts
GROUP BY ts

-- reads: signal_decisions
SELECT date_trunc('hour', ts) AS hour_start, prediction,
       row_number() OVER (rivals ORDER BY confidence DESC, symbol, ts)::INTEGER AS place,
       symbol, ts, close_price, confidence, count(*) OVER rivals AS candidate_count
FROM signal_decisions
WHERE prediction >= 0
WINDOW rivals AS (PARTITION BY date_trunc('hour', ts), prediction)
QUALIFY place <= 3

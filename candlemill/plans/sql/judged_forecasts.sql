-- reads: decided_forecasts
SELECT symbol, ts, p_up, p_down, side, target
FROM decided_forecasts
WHERE is_latest AND future_close IS NOT NULL

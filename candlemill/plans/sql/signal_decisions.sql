-- reads: decided_forecasts
SELECT symbol, ts, run_ts, close_price, ema_200, prediction, confidence, direction
FROM decided_forecasts
WHERE is_latest

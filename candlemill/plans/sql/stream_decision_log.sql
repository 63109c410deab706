-- reads: logged_forecasts
SELECT * EXCLUDE (forecast_id, is_latest)
FROM logged_forecasts
QUALIFY forecast_id = min(forecast_id) OVER (PARTITION BY symbol, ts, run_ts)

-- reads: logged_forecasts
SELECT * EXCLUDE (forecast_id, is_latest) FROM logged_forecasts WHERE is_latest

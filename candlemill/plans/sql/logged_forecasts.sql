-- reads: decided_forecasts
SELECT symbol, ts, run_ts, time_label, close_price AS price,
       ['NONE', 'SHORT', 'LONG'][prediction + 2] AS prediction,
       printf('%.1f', confidence * 100)::DOUBLE AS confidence, high_price, low_price,
       forecast_id, is_latest
FROM decided_forecasts

-- reads: forward_labels
SELECT symbol, ts, forecast_id, p_up, close_price, future_close,
       if(future_close IS NULL, NULL, target) AS target,
       if(future_close IS NULL, NULL, (p_up > 0.5) = (target = 1)) AS is_correct
FROM forecasts JOIN forward_labels USING (symbol, ts)
WHERE p_up BETWEEN 0 AND 1 AND p_down BETWEEN 0 AND 1 AND isfinite(p_up + p_down)
QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY symbol, ts)

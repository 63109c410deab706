-- Every valid forecast that has a bar, whether or not a later one replaces it.
-- reads: sided_bars
SELECT *,
       forecast_id = max(forecast_id) OVER (PARTITION BY symbol, ts) AS is_latest,
       CASE WHEN p_up >= 0.56::DOUBLE THEN if(side = 'below', -1, 1)
            WHEN p_down >= 0.56::DOUBLE THEN if(side = 'above', -1, 0) ELSE -1 END AS prediction,
       CASE WHEN p_up >= 0.56::DOUBLE THEN p_up ELSE greatest(p_up, p_down) END AS confidence,
       CASE WHEN prediction = 1 THEN 'LONG (BUY)' WHEN prediction = 0 THEN 'SHORT (SELL)'
            WHEN confidence >= 0.56::DOUBLE THEN 'NO TRADE (TREND FILTER)'
            ELSE 'NO TRADE (CONFIDENCE TOO LOW)' END AS direction,
       strftime(run_ts::TIMESTAMP + INTERVAL 330 MINUTE, '%Y-%m-%d %I:%M %p') AS time_label,
       concat_ws(chr(10), '*' || split_part(symbol, '/', 1) || ' ALGO UPDATE*', 'Time: ' || time_label,
                 '', 'Asset: ' || symbol || ' (Testnet)',
                 printf('Current Model Price: $%.2f', close_price), '') AS heading
FROM forecasts JOIN sided_bars USING (symbol, ts)
WHERE p_up BETWEEN 0 AND 1 AND p_down BETWEEN 0 AND 1 AND isfinite(p_up + p_down)

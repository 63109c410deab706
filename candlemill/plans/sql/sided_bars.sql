-- reads: bars=clean_bar_series, indicator_values
SELECT *,
       CASE WHEN abs(close_price - ema_200) <= 1e-12 * greatest(close_price, ema_200) THEN 'level'
            WHEN close_price > ema_200 THEN 'above' ELSE 'below' END AS side
FROM indicator_values

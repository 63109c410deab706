-- The indicators without recurrence of the table that the caller provides as "bars".
WITH lagged AS (
    SELECT *,
           close_price - lag(close_price) OVER w AS change,
           close_price / lag(close_price) OVER w - 1 AS return_1h,
           close_price / lag(close_price, 4) OVER w - 1 AS roc_4h,
           close_price / lag(close_price, 24) OVER w - 1 AS roc_24h,
           greatest(high_price - low_price, abs(high_price - lag(close_price) OVER w),
                    abs(low_price - lag(close_price) OVER w)) AS true_range,
           lead(ts, 6) OVER w AS future_ts,
           lead(close_price, 6) OVER w AS future_close
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), rolled AS (
    SELECT *,
           if(bar_index >= 13, avg(true_range) OVER (w ROWS 13 PRECEDING), NULL) AS atr_14,
           if(bar_index >= 71, max(high_price) OVER (w ROWS 71 PRECEDING), NULL) AS rolling_high,
           if(bar_index >= 71, min(low_price) OVER (w ROWS 71 PRECEDING), NULL) AS rolling_low,
           sum(coalesce(sign(change), 1) * volume) OVER (w ROWS UNBOUNDED PRECEDING) AS obv
    FROM lagged
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT *,
       atr_14 / close_price AS atr_pct,
       rolling_high - 0.618 * (rolling_high - rolling_low) AS fib_support,
       rolling_low + 0.618 * (rolling_high - rolling_low) AS fib_resistance,
       least(abs(close_price - fib_support), abs(close_price - fib_resistance)) / close_price
           AS dist_to_golden_pocket,
       hour(ts)::INTEGER AS hour_of_day,
       sin(2 * pi() * hour_of_day / 24) AS hour_sin,
       cos(2 * pi() * hour_of_day / 24) AS hour_cos,
       if(future_close > close_price * 1.001::DOUBLE, 1, 0) AS target
FROM rolled

-- reads: sided_bars
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, side, count(*) AS bar_count,
       arg_max(close_price, ts) / arg_min(close_price, ts) - 1 AS regime_return,
       max(ts) = max(max(ts)) OVER (PARTITION BY symbol) AS is_current
FROM (
    SELECT *, bar_index - row_number() OVER (PARTITION BY symbol, side ORDER BY ts) AS run
    FROM sided_bars
)
GROUP BY symbol, side, run

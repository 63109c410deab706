-- All price indicators of the table that the caller provides as "bars", one bar at a time.
-- reads: windowed_values
WITH RECURSIVE steps AS (
    SELECT symbol, bar_index, close_price AS ema_9, close_price AS ema_21, close_price AS ema_200,
           0::DOUBLE AS gain, 0::DOUBLE AS loss,
           close_price AS fast, close_price AS slow, 0::DOUBLE AS signal
    FROM windowed_values
    WHERE bar_index = 0
    UNION ALL
    SELECT * REPLACE (
        if(i < 25, 0, signal + (fast - slow - signal) * if(i <= 33, 1 / (i - 24), 2 / 10)) AS signal
    )
    FROM (
        SELECT b.symbol, b.bar_index AS i,
               s.ema_9 + (close_price - s.ema_9) * 2 / 10,
               s.ema_21 + (close_price - s.ema_21) * 2 / 22,
               s.ema_200 + (close_price - s.ema_200) * 2 / 201,
               s.gain + (greatest(change, 0) - s.gain) / least(i, 14),
               s.loss + (greatest(-change, 0) - s.loss) / least(i, 14),
               s.fast + (close_price - s.fast) * if(i < 12, 1 / (i + 1), 2 / 13) AS fast,
               s.slow + (close_price - s.slow) * if(i < 26, 1 / (i + 1), 2 / 27) AS slow,
               s.signal
        FROM steps s JOIN windowed_values b ON b.symbol = s.symbol AND b.bar_index = s.bar_index + 1
    )
)
SELECT *,
       (close_price - ema_9) / ema_9 AS dist_ema9,
       (close_price - ema_21) / ema_21 AS dist_ema21,
       if(bar_index >= 14, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi_14,
       if(bar_index >= 25, fast - slow, NULL) AS macd,
       if(bar_index >= 33, fast - slow - signal, NULL) AS macd_histogram
FROM windowed_values JOIN steps USING (symbol, bar_index)

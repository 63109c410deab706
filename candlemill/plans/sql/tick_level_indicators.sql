-- reads: valid_ticks
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS n FROM valid_ticks
), steps AS (
    SELECT tick_id, symbol, ts, price AS ema_9, price AS ema_21, price AS ema_200, quantity AS obv,
           n, price
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT t.tick_id, t.symbol, t.ts,
           (1 - 2 / 10) * ema_9 + 2 / 10 * t.price,
           (1 - 2 / 22) * ema_21 + 2 / 22 * t.price,
           (1 - 2 / 201) * ema_200 + 2 / 201 * t.price,
           obv + sign(t.price - s.price) * t.quantity, t.n, t.price
    FROM steps s JOIN numbered t ON t.symbol = s.symbol AND t.n = s.n + 1
)
SELECT * EXCLUDE (n, price) FROM steps

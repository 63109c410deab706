-- reads: signal_log_ingest, ema_distances
WITH replayed AS (
    SELECT entry_id, entries.symbol, run_ts, price, prediction, confidence,
           coalesce(bar_count, 0) AS prior_bars,
           coalesce(line + (price - line) * 2 / 201, price) AS ema_200
    FROM (FROM signal_log_ingest WHERE is_valid AND confidence IS NOT NULL) entries
    ASOF LEFT JOIN (
        SELECT symbol, ts, ema_200 AS line,
               row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_count
        FROM ema_distances
    ) trend ON trend.symbol = entries.symbol AND trend.ts < entries.bar_ts
), sided AS (
    SELECT *, if(abs(price - ema_200) <= 1e-12 * greatest(price, ema_200), 'level',
                 if(price > ema_200, 'above', 'below')) AS side
    FROM replayed
)
SELECT * EXCLUDE (side), CASE
    WHEN confidence < 56 THEN if(prediction = 'NONE', 'low_confidence', 'gate_broken')
    WHEN prior_bars = 0 OR (prediction = 'NONE' AND confidence = 56) THEN 'unknown'
    WHEN prediction = 'NONE' AND side = 'below' THEN 'long_vetoed'
    WHEN prediction = 'NONE' AND side = 'above' THEN 'short_vetoed'
    WHEN prediction || ' ' || side IN ('NONE level', 'LONG below', 'SHORT above') THEN 'trend_broken'
    ELSE 'confirmed'
END AS finding
FROM sided

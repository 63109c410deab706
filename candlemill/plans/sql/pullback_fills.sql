-- reads: setup_zones
WITH waits AS (
    SELECT z.symbol, z.ts, prediction, entry_price, later.ts AS later_ts,
           (later.bar_index - own.bar_index)::INTEGER AS waited,
           if(prediction = 1, later.low_price - entry_price, entry_price - later.high_price)
               <= 1e-9 * abs(entry_price) AS fills
    FROM setup_zones z
    JOIN clean_bar_series own ON own.symbol = z.symbol AND own.ts = z.ts
    LEFT JOIN clean_bar_series later
        ON later.symbol = z.symbol AND later.bar_index BETWEEN own.bar_index + 1 AND own.bar_index + 6
    WHERE entry_price IS NOT NULL
)
SELECT symbol, ts, prediction, entry_price,
       CASE WHEN bool_or(fills) THEN 'filled' WHEN count(waited) = 6 THEN 'missed'
            ELSE 'pending' END AS fill_state,
       min(later_ts) FILTER (fills) AS fill_ts, min(waited) FILTER (fills) AS bars_waited
FROM waits
GROUP BY symbol, ts, prediction, entry_price

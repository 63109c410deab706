-- reads: setup_zones
WITH exits AS (
    SELECT z.symbol, z.ts, later.ts AS exit_ts, later.bar_index - own.bar_index AS bars_held,
           if(prediction = 1, later.low_price <= stop_loss, later.high_price >= stop_loss) AS stopped
    FROM setup_zones z
    JOIN clean_bar_series own ON own.symbol = z.symbol AND own.ts = z.ts
    JOIN clean_bar_series later ON later.symbol = z.symbol AND later.ts > z.ts
    WHERE stopped
       OR if(prediction = 1, later.high_price >= take_profit, later.low_price <= take_profit)
    QUALIFY later.ts = min(later.ts) OVER (PARTITION BY z.symbol, z.ts)
)
SELECT symbol, ts, prediction,
       CASE WHEN stopped THEN 'stop' WHEN NOT stopped THEN 'target' ELSE 'open' END AS outcome,
       exit_ts, CASE WHEN stopped THEN stop_loss WHEN NOT stopped THEN take_profit END AS exit_price,
       bars_held
FROM setup_zones LEFT JOIN exits USING (symbol, ts)

-- reads: setup_zones, signal_decisions, valid_ticks
WITH covered AS (
    SELECT z.*, run_ts
    FROM setup_zones z JOIN signal_decisions d USING (symbol, ts)
    WHERE EXISTS (FROM valid_ticks t WHERE t.symbol = z.symbol AND t.ts <= d.run_ts)
), exits AS (
    SELECT z.symbol, z.ts, tick_id AS exit_tick_id, t.ts AS exit_ts, price AS exit_price,
           if(prediction = 1, price <= stop_loss, price >= stop_loss) AS stopped
    FROM covered z JOIN valid_ticks t ON t.symbol = z.symbol AND t.ts > run_ts
    WHERE stopped OR if(prediction = 1, price >= take_profit, price <= take_profit)
    QUALIFY row_number() OVER (PARTITION BY z.symbol, z.ts ORDER BY t.ts, tick_id) = 1
)
SELECT symbol, ts, prediction,
       CASE WHEN stopped THEN 'stop' WHEN NOT stopped THEN 'target' ELSE 'open' END AS outcome,
       exit_tick_id, exit_ts, exit_price
FROM covered LEFT JOIN exits USING (symbol, ts)

-- reads: paper_orders
WITH exits AS (
    SELECT setting_name, o.symbol, o.ts, later.ts AS exit_ts,
           low_price - stop_price <= 1e-12 * stop_price AS stopped
    FROM paper_orders o JOIN clean_bar_series later ON later.symbol = o.symbol AND later.ts > o.ts
    WHERE order_status = 'planned' AND (stopped OR limit_price - high_price <= 1e-12 * limit_price)
    QUALIFY later.ts = min(later.ts) OVER (PARTITION BY setting_name, o.symbol, o.ts)
)
SELECT *, CASE WHEN stopped THEN 'stop' WHEN NOT stopped THEN 'target' ELSE 'open' END AS outcome,
       quantity * (CASE WHEN stopped THEN stop_price WHEN NOT stopped THEN limit_price END
                   - buying_price) AS profit
FROM paper_orders LEFT JOIN exits USING (setting_name, symbol, ts)
WHERE order_status = 'planned'

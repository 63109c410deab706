-- reads: paper_trades
SELECT setting_name, symbol, count(outcome) AS trade_count,
       count(*) FILTER (outcome = 'target') AS target_count,
       count(*) FILTER (outcome = 'stop') AS stop_count,
       count(*) FILTER (outcome = 'open') AS open_count,
       count(*) FILTER (t.is_hit) AS hit_count,
       count(*) FILTER (o.order_status = 'skipped') AS skipped_count,
       count(*) FILTER (o.order_status = 'failed') AS failed_count,
       coalesce(sum(profit), 0) AS realized_profit,
       coalesce(sum(t.quantity * (last_close - t.buying_price)) FILTER (outcome = 'open'), 0)
           AS open_profit
FROM paper_orders o
LEFT JOIN paper_trades t USING (setting_name, symbol, ts)
JOIN (SELECT symbol, max_by(close_price, ts) AS last_close FROM clean_bar_series GROUP BY symbol)
    USING (symbol)
GROUP BY setting_name, symbol

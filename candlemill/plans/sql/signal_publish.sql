-- reads: signal_log_update, trade_alerts, no_trade_alerts
SELECT symbol, ts, run_ts, time_label, prediction, confidence,
       coalesce(order_status, 'none') AS order_status,
       (SELECT count(*) FROM order_intents o WHERE o.symbol = r.symbol AND o.ts = r.ts)::INTEGER
           AS order_rows,
       exported_entries, chart_markers, message
FROM newest_records r
JOIN (FROM trade_alerts UNION ALL BY NAME FROM no_trade_alerts) USING (symbol, ts)
JOIN (
    SELECT symbol, count(*)::INTEGER AS exported_entries,
           (count(*) FILTER (prediction IN ('LONG', 'SHORT')))::INTEGER AS chart_markers
    FROM signal_log_update
    GROUP BY symbol
) USING (symbol)

-- reads: order_intents
SELECT symbol, ts, order_status,
       concat_ws(
           chr(10), heading, '*SIGNAL:* ' || direction,
           printf('Confidence: *%.1f%%*', confidence * 100),
           printf('Win Prob (1%% Target): %.1f%%', win_prob * 100), '', '*SETUP ZONES*',
           'Entry/Pullback: '
               || coalesce('$' || round(entry_price::VARCHAR::DECIMAL(38, 8), 2)::VARCHAR, 'n/a'),
           printf('Take Profit (1%%): $%.2f', take_profit),
           printf('Stop Loss (%s0.5%%): $%.2f', if(z.prediction = 1, '-', '+'), stop_loss), '',
           chr(9881) || chr(65039) || ' *EXECUTION LOG*', order_status
       ) AS message
FROM setup_zones z
JOIN (FROM decided_forecasts WHERE is_latest) USING (symbol, ts)
JOIN (FROM order_intents WHERE leg < 2) USING (symbol, ts)

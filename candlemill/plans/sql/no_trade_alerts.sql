-- reads: decided_forecasts
SELECT symbol, ts,
       CASE WHEN confidence < 0.56::DOUBLE THEN 'Market is too choppy. Staying in cash.'
            ELSE printf('Price ($%.0f) is %s 200 EMA ($%.0f). %s disabled.',
                        close_price, side, ema_200, if(side = 'below', 'Longs', 'Shorts')) END AS status,
       concat_ws(chr(10), heading, '*NO TRADE*', printf('Confidence: %.1f%%', confidence * 100),
                 'Status: ' || status) AS message
FROM decided_forecasts
WHERE is_latest AND prediction = -1

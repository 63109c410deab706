-- reads: decided_forecasts
SELECT symbol, ts, prediction, close_price, atr_14,
       if(prediction = 1, close_price - atr_14 / 2, close_price + atr_14 / 2) AS entry_price,
       close_price * if(prediction = 1, 1.01, 0.99)::DOUBLE AS take_profit,
       close_price * if(prediction = 1, 0.995, 1.005)::DOUBLE AS stop_loss,
       confidence * 0.85::DOUBLE AS win_prob
FROM decided_forecasts
WHERE is_latest AND prediction >= 0

SELECT *
FROM bar_history
WHERE ts IS NOT NULL
  AND open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0 AND volume >= 0
  AND isfinite(greatest(open_price, high_price, low_price, close_price, volume))

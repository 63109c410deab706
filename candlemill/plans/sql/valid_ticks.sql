SELECT DISTINCT *
FROM ticks
WHERE ts IS NOT NULL AND price > 0 AND quantity > 0 AND isfinite(price) AND isfinite(quantity)

-- The table that the caller provides as "candles", numbered within each symbol.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_index FROM candles

-- reads: live_candle_ingest
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at, fetch_id) AS n
    FROM live_candle_ingest
)
SELECT b.symbol, b.ts, b.fetch_id, a.fetch_id AS previous_fetch_id, a.is_closed AS was_closed,
       a.close_price AS old_close, b.close_price AS new_close,
       a.volume AS old_volume, b.volume AS new_volume
FROM numbered a JOIN numbered b ON b.symbol = a.symbol AND b.ts = a.ts AND b.n = a.n + 1
WHERE (a.open_price, a.high_price, a.low_price, a.close_price, a.volume)
   <> (b.open_price, b.high_price, b.low_price, b.close_price, b.volume)

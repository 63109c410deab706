-- reads: live_candle_ingest
SELECT symbol, ts, open_price, high_price, low_price, close_price, volume, fetch_id, fetched_at
FROM live_candle_ingest
WHERE is_closed
QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY symbol, ts)

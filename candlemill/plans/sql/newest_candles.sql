-- reads: live_candle_ingest
SELECT symbol, ts, open_price, high_price, low_price, close_price, volume
FROM live_candle_ingest
WHERE fetch_id IN (SELECT fetch_id FROM fetches WHERE is_newest)

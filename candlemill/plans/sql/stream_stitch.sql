-- reads: clean_bar_series, live_candle_ingest
WITH offered AS (
    FROM clean_bar_series UNION ALL BY NAME FROM live_candle_ingest
), fetch_cuts AS (
    SELECT symbol, fetched_at, fetch_id, min(ts) AS cut_ts FROM live_candle_ingest GROUP BY ALL
)
SELECT symbol, ts, open_price, high_price, low_price, close_price, volume, fetch_id
FROM offered o
WHERE NOT EXISTS (
    FROM fetch_cuts later
    WHERE later.symbol = o.symbol AND later.cut_ts <= o.ts
      AND (o.fetch_id IS NULL OR (later.fetched_at, later.fetch_id) > (o.fetched_at, o.fetch_id))
)

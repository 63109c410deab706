-- The whole series that each fetch gives, with the fetch's id in place of the symbol.
-- reads: clean_bar_series, live_candle_ingest
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_index
FROM (
    SELECT fetch_id AS symbol, ts, open_price, high_price, low_price, close_price, volume,
           false AS used_live
    FROM fetches
    JOIN clean_bar_series USING (symbol)
    LEFT JOIN (SELECT fetch_id, min(ts) AS cut_ts FROM live_candle_ingest GROUP BY 1) USING (fetch_id)
    WHERE cut_ts IS NULL OR ts < cut_ts
    UNION ALL
    SELECT fetch_id, ts, open_price, high_price, low_price, close_price, volume, true
    FROM live_candle_ingest
)

-- reads: macro_quote_ingest
SELECT ticker, ts,
       close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY ts) - 1 AS quote_return
FROM macro_quote_ingest
QUALIFY quote_return IS NOT NULL

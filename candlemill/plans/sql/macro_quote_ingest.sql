WITH timed AS (
    SELECT *, try_cast(trim(quote_time, ' ') AS TIMESTAMPTZ) AS ts
    FROM macro_quotes
    WHERE ticker IN ('SPY', 'DX-Y.NYB') AND regexp_full_match(
        quote_time, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)? *')
)
SELECT ticker, ts,
       nullif(ohlcv.open_price, 'NaN') AS open_price, nullif(ohlcv.high_price, 'NaN') AS high_price,
       nullif(ohlcv.low_price, 'NaN') AS low_price, ohlcv.close_price AS close_price,
       nullif(ohlcv.volume, 'NaN') AS volume
FROM timed
WHERE ts >= TIMESTAMPTZ '2025-03-14 00:00:00+00' - INTERVAL 729 DAY
  AND ts < TIMESTAMPTZ '2025-03-14 00:00:00+00'
  AND ohlcv.close_price > 0 AND isfinite(ohlcv.close_price)
QUALIFY quote_id = max(quote_id) OVER (PARTITION BY ticker, ts)

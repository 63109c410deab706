-- reads: fetches
WITH listed AS (
    SELECT fetch_id, symbol, fetched_at,
           unnest(candles) AS c, generate_subscripts(candles, 1) AS candle_no
    FROM (SELECT *, if(worked, payload, '[]')::JSON::DOUBLE[][] AS candles FROM fetches)
), valid AS (
    SELECT *
    FROM listed
    WHERE len(c) = 6 AND list_count(c) = 6 AND isfinite(list_max(c))
      AND c[1] = floor(c[1]) AND c[1] >= 0 AND c[1] < 253402300800000
      AND list_min(c[2:5]) > 0 AND c[6] >= 0
    QUALIFY candle_no = max(candle_no) OVER (PARTITION BY fetch_id, c[1])
)
SELECT fetch_id, symbol, fetched_at, epoch_ms(c[1]::BIGINT)::TIMESTAMPTZ AS ts,
       c[2] AS open_price, c[3] AS high_price, c[4] AS low_price, c[5] AS close_price, c[6] AS volume,
       ts + INTERVAL 1 HOUR <= fetched_at AS is_closed
FROM valid

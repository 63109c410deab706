-- The order of every latest forecast under each setting; amounts are whole numbers of 1e-12.
-- reads: decided_forecasts
WITH settings(setting_name, gate, size, horizon, rise, gain_points, stop_points) AS (
    VALUES ('default', 0.56, 100, 6, 1.001, 10100, 9950),
           ('quick', 0.52, 50, 3, 1.0005, 10050, 9975),
           ('patient', 0.6, 1000, 24, 1.005, 10400, 9800)
), units AS (
    SELECT s.*, f.symbol, f.ts, f.close_price AS buying_price,
           later.close_price > f.close_price * rise::DOUBLE AS is_hit,
           CASE WHEN p_up >= gate::DOUBLE THEN if(side = 'below', -1, 1)
                WHEN p_down >= gate::DOUBLE THEN if(side = 'above', -1, 0) ELSE -1 END AS call,
           replace(try_cast(f.close_price::VARCHAR AS DECIMAL(28, 12))::VARCHAR, '.', '')::HUGEINT
               AS price,
           replace(lot_step::VARCHAR, '.', '')::HUGEINT AS lot,
           replace(price_tick::VARCHAR, '.', '')::HUGEINT AS tick
    FROM decided_forecasts f
    JOIN settings s ON true
    LEFT JOIN markets m ON m.symbol = f.symbol
    LEFT JOIN clean_bar_series later
        ON later.symbol = f.symbol AND later.bar_index = f.bar_index + horizon
    WHERE is_latest
)
SELECT setting_name, symbol, ts, buying_price, is_hit,
       if(price > 0 AND lot > 0 AND tick > 0,
          size * 1000000000000000000000000 // price // lot * lot, 0) / 1e12 AS quantity,
       CASE WHEN call < 0 THEN 'none' WHEN quantity = 0 THEN 'failed'
            WHEN call = 0 THEN 'skipped' ELSE 'planned' END AS order_status,
       if(tick > 0, (price * gain_points + tick * 5000) // (tick * 10000) * tick, 0) / 1e12
           AS limit_price,
       if(tick > 0, (price * stop_points + tick * 5000) // (tick * 10000) * tick, 0) / 1e12
           AS stop_price
FROM units

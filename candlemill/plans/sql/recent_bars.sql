-- reads: clean_bar_series
SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INTEGER AS recency,
       open_price, high_price, low_price, close_price, volume
FROM clean_bar_series
QUALIFY recency <= 200

-- reads: candles=advancing_loads, bars=numbered_candles, feature_values
SELECT * EXCLUDE (open_price, high_price, low_price, volume) FROM feature_values

-- reads: bars=stitch_live_history, feature_values
SELECT * FROM feature_values

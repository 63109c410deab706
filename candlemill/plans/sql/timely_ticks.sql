-- reads: valid_ticks
SELECT * FROM valid_ticks WHERE received_at <= ts + INTERVAL 2 HOUR

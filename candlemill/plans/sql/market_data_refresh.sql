-- reads: bars=stitched_files, filled_returns
SELECT * FROM bars JOIN filled_returns USING (symbol, ts)

-- reads: bracket_outcomes, signal_decisions
SELECT prediction, least(floor(20 * confidence), 19)::INTEGER AS band, count(*) AS signal_count,
       count(exit_ts) AS closed_count, count(*) FILTER (outcome = 'target') AS win_count,
       avg(confidence * 0.85) FILTER (outcome <> 'open') AS claimed_win_rate,
       win_count / nullif(closed_count, 0) AS actual_win_rate, avg(bars_held) AS mean_bars_held
FROM bracket_outcomes JOIN signal_decisions USING (symbol, ts, prediction)
GROUP BY prediction, band

-- reads: judged_forecasts
SELECT least(floor(20 * p_up), 19)::INTEGER AS bin_index, count(*) AS forecast_count,
       count(*) FILTER (target = 1) AS up_count, avg(p_up) AS mean_p_up, avg(target) AS up_rate,
       avg((p_up - target) ^ 2) AS brier_score
FROM judged_forecasts
GROUP BY bin_index

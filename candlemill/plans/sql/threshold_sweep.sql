-- reads: judged_forecasts
WITH decided AS (
    SELECT threshold_pct::INTEGER AS threshold_pct, trend_filter, target,
           CASE WHEN p_up >= threshold_pct / 100 THEN if(trend_filter AND side = 'below', -1, 1)
                WHEN p_down >= threshold_pct / 100 THEN if(trend_filter AND side = 'above', -1, 0)
                ELSE -1 END AS prediction
    FROM (SELECT range AS threshold_pct, unnest([true, false]) AS trend_filter FROM range(50, 71))
    LEFT JOIN judged_forecasts ON true
)
SELECT threshold_pct, trend_filter,
       count(*) FILTER (prediction = 1) AS long_count, count(*) FILTER (prediction = 0) AS short_count,
       count(*) FILTER (prediction = target) AS hit_count,
       hit_count / nullif(long_count + short_count, 0) AS hit_rate,
       (long_count + short_count) / nullif(count(target), 0) AS coverage
FROM decided
GROUP BY threshold_pct, trend_filter

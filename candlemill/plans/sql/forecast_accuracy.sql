-- reads: judged_forecasts
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY is_total, symbol ORDER BY p_up)
               + (count(*) OVER (PARTITION BY is_total, symbol, p_up) - 1) / 2 AS mean_rank
    FROM (
        SELECT false AS is_total, symbol, p_up, target FROM judged_forecasts
        UNION ALL
        SELECT true, '*', p_up, target FROM judged_forecasts
    )
)
SELECT is_total, symbol, count(*) AS forecast_count, count(*) FILTER (target = 1) AS up_count,
       avg(((p_up > 0.5) = (target = 1))::INTEGER) AS accuracy,
       (sum(mean_rank * target) - up_count * (up_count + 1) / 2)
           / nullif(up_count * (forecast_count - up_count), 0) AS auc
FROM ranked
GROUP BY is_total, symbol

-- reads: scaled_values
WITH train AS (
    SELECT symbol, ts, feature_name AS name, z FROM scaled_values WHERE split = 'train'
    UNION ALL
    SELECT symbol, ts, 'target', target FROM split_rows WHERE split = 'train'
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS row_count,
       if(least(stddev_pop(a.z), stddev_pop(b.z)) >= 1e-6, corr(a.z, b.z), NULL) AS correlation
FROM train a JOIN train b ON a.symbol = b.symbol AND a.ts = b.ts AND a.name < b.name
GROUP BY a.name, b.name

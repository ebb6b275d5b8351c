WITH moments AS (
    SELECT measure, avg(x) AS mean, stddev_samp(x) AS stddev FROM {{sales_measures}} GROUP BY ALL
)
SELECT measure, mean, stddev, mean - 3 * stddev AS lower_bound, mean + 3 * stddev AS upper_bound,
       count(*) FILTER (abs(x - mean) > 3 * stddev) AS outliers
FROM {{sales_measures}} JOIN moments USING (measure)
GROUP BY ALL

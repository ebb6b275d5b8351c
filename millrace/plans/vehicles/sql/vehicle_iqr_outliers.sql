WITH fenced AS (
    SELECT measure, x, quantile_cont(x, 0.25) OVER own AS q1, quantile_cont(x, 0.75) OVER own AS q3,
           q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
    FROM {{sales_measures}}
    WINDOW own AS (PARTITION BY measure)
)
SELECT * EXCLUDE x, count(*) FILTER (x < lower_bound OR x > upper_bound) AS outliers
FROM fenced
GROUP BY ALL

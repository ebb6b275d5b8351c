WITH boxed AS (
    SELECT motorcycle_group, total, quantile_cont(total, 0.25) OVER box AS q1,
           quantile_cont(total, 0.5) OVER box AS median, quantile_cont(total, 0.75) OVER box AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM vehicle_sales
    WHERE motorcycle_group IS NOT NULL AND total IS NOT NULL
    WINDOW box AS (PARTITION BY motorcycle_group)
)
SELECT motorcycle_group, q1, median, q3, min(total) FILTER (total >= low) AS whisker_low,
       max(total) FILTER (total <= high) AS whisker_high,
       count(*) FILTER (total < low OR total > high) AS outliers
FROM boxed
GROUP BY ALL

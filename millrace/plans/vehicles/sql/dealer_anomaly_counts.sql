WITH judged AS (
    SELECT dealer_origin, deviation, quantile_cont(deviation, 0.25) OVER () AS q1,
           quantile_cont(deviation, 0.75) OVER () AS q3,
           deviation < q1 - 1.5 * (q3 - q1) OR deviation > q3 + 1.5 * (q3 - q1) AS iqr,
           abs(deviation - avg(deviation) OVER ()) > 3 * stddev_samp(deviation) OVER () AS zscore
    FROM {{priced_sales}}
)
SELECT method, dealer_origin, count(*) AS anomalies
FROM judged UNPIVOT (anomalous FOR method IN (iqr, zscore))
WHERE anomalous AND dealer_origin IS NOT NULL
GROUP BY ALL

SELECT motorcycle_name, motorcycle_group, dealer_origin,
       count(*) FILTER (deviation >= 3) AS anomalies, count(total) AS sale_count,
       100 * anomalies / sale_count AS anomaly_pct
FROM {{priced_sales}}
WHERE motorcycle_name IS NOT NULL AND motorcycle_group IS NOT NULL AND dealer_origin IS NOT NULL
GROUP BY motorcycle_name, motorcycle_group, dealer_origin
HAVING anomalies > 0

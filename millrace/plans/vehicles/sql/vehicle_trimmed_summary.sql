SELECT breakdown, group_value, sum(qty)::BIGINT AS qty_sum, avg(qty) AS qty_mean,
       sum(total)::BIGINT AS total_sum, avg(total) AS total_mean, avg(deviation) AS deviation_mean,
       kept_pct
FROM {{trimmed_sales}}
GROUP BY ALL

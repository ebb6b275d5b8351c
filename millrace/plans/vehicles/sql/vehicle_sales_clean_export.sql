SELECT breakdown, purchase_date, group_value, sum(total)::BIGINT AS total_sum
FROM {{trimmed_sales}}
WHERE purchase_date IS NOT NULL
GROUP BY ALL

SELECT payment_date, p_type AS category_name, supplier_id AS store_id, c_name AS customer_name,
       n_name AS country, r_name AS area, amount
FROM {{sales_fact_build}}
LEFT JOIN part ON p_partkey = part_id
LEFT JOIN customer ON c_custkey = customer_id
LEFT JOIN nation ON n_nationkey = customer_nation_id
LEFT JOIN region ON r_regionkey = n_regionkey

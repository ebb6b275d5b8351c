SELECT c_name AS customer_name,
       ((SELECT max(o_orderdate)::DATE FROM orders) - min(o_orderdate)::DATE)::INT AS recency,
       count(o_totalprice) AS frequency,
       sum(o_totalprice::DECIMAL(18, 2))::DECIMAL(28, 2) AS monetary
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
GROUP BY c_name

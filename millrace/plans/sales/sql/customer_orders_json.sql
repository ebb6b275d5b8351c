SELECT c_custkey, c_name, '[' || string_agg(record, ',' ORDER BY o_orderkey) || ']' AS order_details
FROM customer LEFT JOIN {{orders_as_json}} ON o_custkey = c_custkey
GROUP BY c_custkey, c_name

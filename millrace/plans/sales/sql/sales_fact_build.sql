SELECT l_orderkey AS order_id, l_linenumber AS line_no, c_custkey AS customer_id,
       c_nationkey AS customer_nation_id, p_partkey AS part_id, s_suppkey AS supplier_id,
       n_regionkey AS supplier_region_id, l_extendedprice::DECIMAL(18, 2) AS amount,
       o_orderdate AS payment_date
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN part ON p_partkey = l_partkey
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey

SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice, c_name, c_mktsegment
FROM orders LEFT JOIN customer ON c_custkey = o_custkey

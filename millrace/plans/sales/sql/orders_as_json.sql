SELECT o_custkey, o_orderkey,
       '{' || concat_ws(',',
           '"order_id":' || o_orderkey,
           '"order_date":"' || o_orderdate::DATE || '"',
           '"total":' || o_totalprice::DECIMAL(18, 2)) || '}' AS record
FROM orders

SELECT o_orderkey,
       row_number() OVER (
           ORDER BY o_orderdate NULLS LAST, o_totalprice DESC NULLS LAST, o_orderkey
       ) AS surrogate_key
FROM orders

WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderkey) - 1) // 10000 AS page
    FROM {{orders_as_json}}
    WHERE o_custkey IS NOT NULL
)
SELECT o_custkey AS c_custkey, page::INTEGER AS page,
       '[' || string_agg(record, ',' ORDER BY o_orderkey) || ']' AS order_details
FROM paged
GROUP BY ALL

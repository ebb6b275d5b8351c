WITH repeated AS (
    SELECT n_name AS country, c_mktsegment AS channel, o_orderdate::DATE AS order_date,
           l_orderkey, l_quantity, sum(l_quantity) AS total
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT country, channel,
       list({'total': total, 'order_date': order_date}
            ORDER BY order_date NULLS FIRST, total NULLS FIRST) AS series
FROM repeated
GROUP BY ALL

WITH recent AS (
    SELECT o_custkey FROM orders
    WHERE o_orderdate >= (SELECT date_trunc('month', max(o_orderdate)) - INTERVAL 2 MONTH FROM orders)
)
SELECT c_custkey, c_name,
       if(EXISTS (FROM recent WHERE o_custkey = c_custkey), 'active', 'dormant') AS activity
FROM customer

WITH fenced AS (
    SELECT *, quantile_cont(deviation, 0.25) OVER () AS q1,
           quantile_cont(deviation, 0.75) OVER () AS q3
    FROM {{priced_sales}}
)
FROM (SELECT *, 100 * count(*) OVER () / (SELECT count(*) FROM vehicle_sales) AS kept_pct
      FROM fenced WHERE deviation < q3 + 1.5 * (q3 - q1))
UNPIVOT (group_value FOR breakdown IN (motorcycle_name, motorcycle_group))

WITH amounts AS (
    SELECT scope, (amount::DECIMAL(18, 2) * 100)::HUGEINT AS x
    FROM {{scoped_payments}} WHERE amount IS NOT NULL
), spans AS (
    SELECT scope, min(x) AS lo, max(x) AS hi FROM amounts GROUP BY scope
), binned AS (
    SELECT scope, x,
           CASE WHEN hi = lo THEN 0 WHEN x = hi THEN 49 ELSE 50 * (x - lo) // (hi - lo) END AS bin_no
    FROM amounts JOIN spans USING (scope)
)
SELECT scope, bin_no::INT AS bin_no,
       ((100 * lo + 2 * bin_no * (hi - lo))::DECIMAL(22, 0) * 0.0001)::DECIMAL(22, 4) AS lower_edge,
       count(x) AS row_count
FROM (SELECT *, unnest(range(50)) AS bin_no FROM spans) LEFT JOIN binned USING (scope, bin_no)
GROUP BY ALL

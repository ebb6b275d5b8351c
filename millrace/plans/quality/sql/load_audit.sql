WITH times(table_name, t) AS (
    SELECT 'employee_extracts', modifieddate FROM employee_extracts
    UNION ALL SELECT 'member_changes', changed_at FROM member_changes
    UNION ALL SELECT 'ratings', rated_at FROM ratings
    UNION ALL SELECT 'orders', o_orderdate FROM orders
), compared AS (
    SELECT *, true AS present, max(t) OVER (PARTITION BY table_name) AS newest FROM times
)
SELECT table_name, count(present) AS row_count, max(t) AS last_modified,
       count(*) FILTER (t = newest) AS rows_at_last,
       count(*) FILTER (strftime(t, '%Y %U') = strftime(newest, '%Y %U')) AS rows_in_week,
       count(*) FILTER (strftime(t, '%Y %m') = strftime(newest, '%Y %m')) AS rows_in_month
FROM (SELECT unnest(['employee_extracts', 'member_changes', 'ratings', 'orders']) AS table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name

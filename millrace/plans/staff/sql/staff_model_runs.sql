WITH staged AS (
    SELECT *, dense_rank() OVER (ORDER BY extract_date) AS run FROM {{newest_employee_rows}}
), newest_before AS (
    SELECT run, max(max(modifieddate)) OVER (
        ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM staged
    GROUP BY run
), employees AS (
    FROM staged JOIN newest_before USING (run)
    WHERE newest IS NULL OR modifieddate > newest
    QUALIFY row_number() OVER (PARTITION BY businessentityid ORDER BY run DESC) = 1
), postings AS (
    SELECT department, run = max(run) OVER () AS is_open
    FROM staged
    WINDOW runs AS (PARTITION BY businessentityid ORDER BY run)
    QUALIFY lead(run) OVER runs IS DISTINCT FROM run + 1
         OR lead(department) OVER runs IS DISTINCT FROM department
), peaks AS (
    SELECT department, max(headcount) AS peak_headcount
    FROM (SELECT department, count(*) AS headcount FROM staged GROUP BY department, run)
    GROUP BY department
)
SELECT department,
       (SELECT count(*) FROM employees AS e
        WHERE e.department IS NOT DISTINCT FROM d.department) AS employees_on_file,
       (SELECT count(*) FROM postings AS p
        WHERE p.department IS NOT DISTINCT FROM d.department AND is_open) AS open_postings,
       (SELECT count(*) FROM postings AS p
        WHERE p.department IS NOT DISTINCT FROM d.department AND NOT is_open) AS ended_postings,
       peak_headcount
FROM peaks AS d

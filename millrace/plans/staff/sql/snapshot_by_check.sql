WITH opened AS (
    SELECT *, extract_date = (SELECT max(extract_date) FROM employee_extracts) AS is_last
    FROM {{newest_employee_rows}}
    WINDOW runs AS (PARTITION BY businessentityid ORDER BY extract_date)
    QUALIFY is_last OR row_number() OVER runs = 1
         OR jobtitle IS DISTINCT FROM lag(jobtitle) OVER runs
         OR rate IS DISTINCT FROM lag(rate) OVER runs
)
SELECT businessentityid, extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY businessentityid ORDER BY extract_date) AS valid_to,
       jobtitle, rate, if(is_last, department, NULL) AS department
FROM opened

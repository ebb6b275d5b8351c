WITH opened AS (
    FROM {{newest_employee_rows}}
    WINDOW runs AS (PARTITION BY businessentityid ORDER BY extract_date)
    QUALIFY row_number() OVER runs = 1
        OR jobtitle IS DISTINCT FROM lag(jobtitle) OVER runs
        OR department IS DISTINCT FROM lag(department) OVER runs
        OR rate IS DISTINCT FROM lag(rate) OVER runs
)
SELECT businessentityid, extract_date AS run_date, modifieddate AS valid_from,
       lead(modifieddate) OVER (PARTITION BY businessentityid ORDER BY extract_date) AS valid_to,
       jobtitle, department, rate
FROM opened

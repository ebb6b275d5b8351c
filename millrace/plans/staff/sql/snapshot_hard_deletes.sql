WITH runs AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_run
    FROM employee_extracts GROUP BY extract_date
), marked AS (
    SELECT *, extract_date IS DISTINCT FROM lag(next_run) OVER own
              OR jobtitle IS DISTINCT FROM lag(jobtitle) OVER own
              OR department IS DISTINCT FROM lag(department) OVER own AS opens
    FROM {{newest_employee_rows}} JOIN runs USING (extract_date)
    WINDOW own AS (PARTITION BY businessentityid ORDER BY extract_date)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY businessentityid ORDER BY extract_date) AS version
    FROM marked
)
SELECT businessentityid, min(extract_date) AS valid_from,
       last(next_run ORDER BY extract_date) AS valid_to, jobtitle, department
FROM numbered
GROUP BY businessentityid, version, jobtitle, department

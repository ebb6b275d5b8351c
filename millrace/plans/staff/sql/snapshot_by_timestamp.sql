WITH opened AS (
    FROM {{newest_employee_rows}}
    QUALIFY coalesce(modifieddate > max(modifieddate) OVER (
        PARTITION BY businessentityid ORDER BY extract_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT businessentityid, modifieddate AS valid_from,
       lead(modifieddate) OVER (PARTITION BY businessentityid ORDER BY extract_date) AS valid_to,
       md5(businessentityid || '|' || strftime(modifieddate, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       jobtitle, department, rate
FROM opened

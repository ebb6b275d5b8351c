WITH actual AS (
    FROM {{newest_employee_rows}} QUALIFY extract_date = max(extract_date) OVER ()
)
SELECT businessentityid,
       CASE feed.state WHEN 'missing' THEN 'insert'
                       WHEN 'stale' THEN 'update'
                       WHEN 'gone' THEN 'delete' END AS repair,
       actual.modifieddate, actual.jobtitle, actual.department, actual.rate
FROM {{employee_change_feed}} AS feed LEFT JOIN actual USING (businessentityid)

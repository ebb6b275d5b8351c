SELECT row_number() OVER (ORDER BY department, groupname NULLS FIRST) AS departmentid,
       department, groupname, max(modifieddate) AS modifieddate,
       (SELECT max(extract_date) FROM employee_extracts) AS curated_date
FROM employee_extracts
WHERE department IS NOT NULL
GROUP BY department, groupname

SELECT row_id, businessentityid, extract_date, jobtitle, rate
FROM employee_extracts
QUALIFY extract_date = min(extract_date) OVER (PARTITION BY businessentityid)

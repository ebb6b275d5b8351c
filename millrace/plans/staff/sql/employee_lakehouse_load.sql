SELECT businessentityid, row_id, loginid, jobtitle, organizationlevel, vacationhours,
       sickleavehours, currentflag, modifieddate, extract_date AS curated_date
FROM {{newest_employee_rows}} SEMI JOIN {{loadable_rows}} USING (row_id)
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY businessentityid)

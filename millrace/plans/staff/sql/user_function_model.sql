SELECT row_id,
       upper(regexp_replace(jobtitle, '([A-Za-z])[A-Za-z]*|[^A-Za-z]', '\1', 'g')) AS title_initials,
       max(vacationhours) OVER (PARTITION BY extract_date, department) - vacationhours
           AS hours_below_top
FROM employee_extracts

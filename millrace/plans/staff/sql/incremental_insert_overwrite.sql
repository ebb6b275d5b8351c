WITH runs AS (SELECT DISTINCT extract_date AS run FROM employee_extracts)
SELECT row_id, businessentityid, extract_date, modifieddate, jobtitle
FROM employee_extracts
WHERE (extract_date = (SELECT min(run) FROM runs) OR modifieddate >= extract_date - 60)
  AND NOT EXISTS (FROM runs WHERE run > extract_date AND modifieddate >= run - 60)

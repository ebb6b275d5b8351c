-- The staged rows that a load may take: all of the first extract, and recent ones of the others.
FROM employee_extracts
WHERE extract_date = (SELECT min(extract_date) FROM employee_extracts)
   OR modifieddate >= extract_date - 2

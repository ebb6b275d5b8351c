SELECT row_id, businessentityid, ratechangedate, extract_date, rate
FROM employee_extracts
QUALIFY ratechangedate IS NULL
     OR extract_date = max(extract_date) OVER (PARTITION BY businessentityid, ratechangedate)

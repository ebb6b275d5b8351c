FROM employee_extracts
QUALIFY row_number() OVER (
    PARTITION BY extract_date, businessentityid ORDER BY modifieddate DESC, row_id DESC) = 1

WITH sources AS (
    FROM employee_extracts
    WHERE loginid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY extract_date, loginid ORDER BY modifieddate DESC, row_id DESC) = 1
)
SELECT row_id, loginid, extract_date, vacationhours,
       first_value(jobtitle) OVER newest_first AS jobtitle, first_value(rate) OVER newest_first AS rate
FROM sources
WINDOW newest_first AS (PARTITION BY loginid ORDER BY extract_date DESC)
QUALIFY extract_date = min(extract_date) OVER (PARTITION BY loginid)
UNION ALL
SELECT row_id, loginid, extract_date, vacationhours, jobtitle, rate
FROM employee_extracts
WHERE loginid IS NULL

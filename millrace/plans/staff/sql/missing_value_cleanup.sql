WITH examined AS (
    SELECT row_id, jobtitle, organizationlevel, vacationhours, rate,
           (jobtitle IS NOT NULL)::INT + (organizationlevel IS NOT NULL)::INT
           + (vacationhours IS NOT NULL)::INT + (rate IS NOT NULL)::INT AS filled
    FROM employee_extracts
)
SELECT * EXCLUDE filled FROM (
    SELECT 'complete' AS rule_name, * FROM examined WHERE filled = 4
    UNION ALL SELECT 'two_values', * FROM examined WHERE filled >= 2
    UNION ALL SELECT 'titled', * FROM examined WHERE jobtitle IS NOT NULL
    UNION ALL SELECT 'filled', * REPLACE (coalesce(jobtitle, 'Unassigned') AS jobtitle) FROM examined
)

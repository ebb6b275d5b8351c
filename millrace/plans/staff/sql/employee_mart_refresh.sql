-- A written row stays in its month unless it was overwritten while that month was still refreshed.
WITH written AS (
    SELECT *, lead(extract_date) OVER (PARTITION BY businessentityid ORDER BY extract_date) AS replaced
    FROM {{newest_employee_rows}} SEMI JOIN {{loadable_rows}} USING (row_id)
)
SELECT strftime(extract_date, '%Y%m')::INT AS month_key, businessentityid, row_id, jobtitle,
       vacationhours, modifieddate, extract_date AS curated_date
FROM written
WHERE replaced IS NULL OR date_diff('month', extract_date, replaced) > 2

SELECT businessentityid, department, groupname, modifieddate, extract_date AS curated_date
FROM {{loadable_rows}}
WHERE department IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY businessentityid, department
    ORDER BY extract_date DESC, modifieddate DESC, row_id DESC) = 1

SELECT businessentityid, ratechangedate, rate, modifieddate AS modifiedutcdate,
       extract_date AS curated_date
FROM {{loadable_rows}}
WHERE ratechangedate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY businessentityid, ratechangedate
    ORDER BY extract_date DESC, modifieddate DESC, row_id DESC) = 1

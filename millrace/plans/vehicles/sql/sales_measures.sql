-- One row per measure and value, and one null value so that no measure is missing.
FROM (SELECT COLUMNS('total|price|qty|deviation')::DOUBLE FROM {{priced_sales}})
UNPIVOT (x FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT unnest(['total', 'price', 'qty', 'unit_price', 'price_gap', 'deviation']), NULL

WITH objects AS (
    SELECT topic, doc, row_number() OVER () AS id, count(*) OVER (PARTITION BY topic) AS table_rows
    FROM {{decoded_messages}} WHERE doc IS NOT NULL
)
SELECT topic, lower(member) AS column_name, table_rows, count(DISTINCT id) AS filled_rows
FROM (SELECT *, unnest(json_keys(doc)) AS member, unnest(json_type(doc, '$.*')) AS kind FROM objects)
WHERE kind <> 'NULL'
GROUP BY ALL

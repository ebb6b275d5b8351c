WITH lists AS (
    SELECT response_id, post_id, list_name, coalesce((doc -> list_name) -> '$[*]', []) AS items
    FROM (SELECT *, unnest(['categories', 'tags', 'companies', 'vsitems', 'external_scripts'])
                        AS list_name
          FROM {{decodable_responses}} WHERE endpoint = 'posts')
)
SELECT response_id, list_name, item_no, post_id, (item ->> 'id')::BIGINT AS child_id,
       CASE list_name
           WHEN 'vsitems' THEN regexp_replace(item ->> '$', '<[^>\n]*>', '', 'g')
           WHEN 'external_scripts' THEN item ->> '$'
           ELSE item ->> 'name' END AS child_value
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS item_no FROM lists)
UNION ALL
SELECT response_id, list_name, 0, post_id, NULL, ''
FROM lists
WHERE len(items) = 0 AND list_name NOT IN ('categories', 'tags')

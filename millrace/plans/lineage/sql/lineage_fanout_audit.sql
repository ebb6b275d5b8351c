WITH links AS {{resource_links}},
related(rule_name, resource_id, name) AS (
    SELECT 'model_fanout', parent_id, c.resource_name FROM links
    WHERE c.type = 'model' AND child_id NOT IN (SELECT parent_id FROM links)
    UNION ALL
    SELECT 'source_fanout', parent_id, c.resource_name FROM links
    WHERE p.type = 'source' AND c.type = 'model'
    UNION ALL
    SELECT 'multiple_sources_joined', child_id, p.resource_name FROM links WHERE p.type = 'source'
)
SELECT rule_name, resource_id, count(*) AS related_count,
       coalesce(string_agg(name, ', ' ORDER BY name), '') AS related_names
FROM related
GROUP BY ALL
HAVING count(*) >= if(rule_name = 'model_fanout', 3, 2)

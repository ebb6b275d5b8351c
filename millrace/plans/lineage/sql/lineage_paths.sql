WITH RECURSIVE links AS MATERIALIZED (SELECT parent_id, child_id, p.is_view FROM {{resource_links}}),
walk AS (
    SELECT [resource_id] AS path, resource_id AS parent_id, resource_id AS child_id, 0 AS distance,
           NULL::BOOLEAN AS chain_of_views
    FROM {{described_resources}} WHERE type <> 'test'
    UNION ALL
    SELECT path || [links.child_id], walk.parent_id, links.child_id, distance + 1,
           coalesce(chain_of_views, true) AND is_view
    FROM walk JOIN links ON links.parent_id = walk.child_id
    WHERE NOT list_contains(path, links.child_id)
)
FROM walk

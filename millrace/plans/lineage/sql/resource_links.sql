-- Each link with its whole parent as the struct p and its whole child as the struct c.
WITH built AS (FROM {{described_resources}} WHERE type <> 'test')
SELECT e.parent_id, e.resource_id AS child_id, p, c
FROM {{lineage_edges}} e
JOIN built p ON p.resource_id = e.parent_id
JOIN built c ON c.resource_id = e.resource_id

WITH links AS (SELECT parent_id, child_id FROM {{resource_links}})
SELECT a.parent_id, a.child_id AS middle_id, b.child_id
FROM links a
JOIN links b ON b.parent_id = a.child_id
JOIN links direct ON direct.parent_id = a.parent_id AND direct.child_id = b.child_id
WHERE a.parent_id <> a.child_id AND b.child_id NOT IN (a.parent_id, a.child_id)
  AND (SELECT count(*) FROM links WHERE links.parent_id = a.child_id) = 1

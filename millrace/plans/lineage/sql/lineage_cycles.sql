WITH reaches AS (SELECT DISTINCT parent_id AS one, child_id AS other FROM {{lineage_paths}}),
mutual AS (FROM reaches INTERSECT SELECT other, one FROM reaches),
cycles AS (SELECT one, min(other) AS cycle_id, count(*) AS cycle_size FROM mutual GROUP BY one)
SELECT cycle_id, parent_id, child_id, cycle_size
FROM {{resource_links}}
JOIN mutual ON one = parent_id AND other = child_id
JOIN cycles USING (one)

WITH paths AS {{lineage_paths}},
on_cycle AS (
    SELECT paths.parent_id
    FROM paths JOIN {{resource_links}} back
      ON back.parent_id = paths.child_id AND back.child_id = paths.parent_id
)
SELECT child_id AS resource_id,
       if(bool_or(parent_id IN (FROM on_cycle)), NULL, max(distance)) AS build_level
FROM paths
GROUP BY child_id

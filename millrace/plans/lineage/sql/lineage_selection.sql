WITH paths AS {{lineage_paths}},
starts AS (
    SELECT resource_id FROM {{described_resources}}
    WHERE type = 'model' AND materialization = 'incremental'
), down AS (
    SELECT child_id AS resource_id, min(distance) AS steps_down
    FROM paths WHERE parent_id IN (FROM starts) GROUP BY ALL
), up AS (
    SELECT parent_id AS resource_id, min(distance) AS steps_up
    FROM paths WHERE child_id IN (FROM starts) GROUP BY ALL
), selected AS (
    SELECT DISTINCT parent_id AS resource_id
    FROM paths WHERE child_id IN (SELECT resource_id FROM down)
)
FROM selected LEFT JOIN down USING (resource_id) LEFT JOIN up USING (resource_id)

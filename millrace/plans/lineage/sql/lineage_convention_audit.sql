WITH layers(name, folder, prefixes) AS (
    VALUES ('staging', 'staging', ['snap_', 'stg_']), ('transform', 'intermediate', ['int_']),
           ('marts', 'marts', ['dim_', 'fct_', 'tbl_']), ('reporting', 'reports', ['rpt_'])
),
placed AS (
    SELECT resource_id, type, prefix, file_name, layered,
           (SELECT arg_max(name, strpos(directory_path, folder)) FROM layers
            WHERE layered AND contains(directory_path, folder)) AS by_folder,
           (SELECT min(name) FROM layers WHERE list_contains(prefixes, prefix)) AS by_prefix
    FROM {{described_resources}}
),
resources AS (
    FROM (SELECT *, if(layered, coalesce(by_prefix, by_folder, 'other'), NULL) AS layer FROM placed)
    LEFT JOIN layers ON name = layer
)
SELECT 'naming_violation' AS rule_name, resource_id, layer, array_to_string(prefixes, ', ') AS advice,
       NULL::BIGINT AS measure
FROM resources WHERE type = 'model' AND list_contains(prefixes, prefix) IS NOT true
UNION ALL
SELECT 'layer_directory', resource_id, layer, 'models/.../' || folder || '/.../' || file_name, NULL
FROM resources WHERE layer <> by_folder
UNION ALL
SELECT rule_name, resource_id, layer, NULL, related_count
FROM {{lineage_fanout_audit}} JOIN resources USING (resource_id)
WHERE rule_name = 'model_fanout' AND related_count >= 4
UNION ALL
SELECT 'chained_views', resource_id, layer, NULL, max(distance)
FROM {{lineage_chained_views}} JOIN resources ON resource_id = child_id
WHERE distance >= 3
GROUP BY resource_id, layer

WITH placed AS (
    SELECT *, unique_id AS resource_id, resource_type AS type,
           if(resource_type = 'source', source_name || '.' || node_name, node_name) AS resource_name,
           if(resource_type = 'source', NULL, split_part(node_name, '_', 1) || '_') AS prefix,
           regexp_extract(file_path, '(?s)^.*/') AS directory_path,
           string_split(file_path, '/')[-1] AS file_name,
           coalesce(materialization IN ('view', 'ephemeral'), false) AS is_view,
           resource_type NOT IN ('test', 'source', 'metric', 'exposure', 'seed') AS layered,
           strpos(directory_path, 'staging') AS s, strpos(directory_path, 'intermediate') AS i,
           strpos(directory_path, 'marts') AS m
    FROM lineage_nodes
    WHERE is_enabled IS NOT false AND package_name <> 'audit_kit'
)
SELECT *,
       CASE WHEN NOT layered THEN NULL WHEN s > greatest(i, m) THEN 'staging'
            WHEN i > greatest(s, m) THEN 'intermediate' WHEN m > 0 THEN 'marts' END AS folder_layer,
       CASE WHEN NOT layered THEN NULL WHEN prefix = 'stg_' THEN 'staging'
            WHEN prefix = 'int_' THEN 'intermediate' WHEN prefix IN ('fct_', 'dim_') THEN 'marts'
            WHEN prefix = 'rpt_' THEN 'other' ELSE coalesce(folder_layer, 'other') END AS layer
FROM placed

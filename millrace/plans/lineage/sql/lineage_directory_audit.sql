WITH resources AS {{described_resources}}
SELECT 'staging_directory' AS rule_name, model.resource_id,
       'models/staging/' || origin.source_name || '/' || model.file_name AS suggested_path
FROM {{lineage_paths}}
JOIN resources origin ON origin.resource_id = parent_id
JOIN resources model ON model.resource_id = child_id
WHERE origin.type = 'source' AND model.type = 'model' AND model.layer = 'staging'
  AND NOT contains(model.directory_path, origin.source_name)
UNION
SELECT 'layer_directory', resource_id,
       if(layer = 'other', NULL, 'models/.../' || layer || '/.../' || file_name)
FROM resources WHERE layer <> folder_layer
UNION
SELECT 'source_directory', resource_id, 'models/staging/' || source_name || '/' || file_name
FROM resources WHERE type = 'source' AND NOT contains(directory_path, source_name)
UNION
SELECT 'test_directory', test.resource_id, model.directory_path
FROM resources test JOIN resources model ON model.resource_id = test.depends_on[-1]
WHERE test.type = 'test' AND model.type = 'model' AND test.directory_path <> model.directory_path

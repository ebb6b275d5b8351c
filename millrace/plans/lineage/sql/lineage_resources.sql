SELECT resource_id, resource_name, resource_type, prefix, directory_path, file_name,
       folder_layer, layer
FROM {{described_resources}}

SELECT path, parent_id, child_id, distance, distance >= 5 AS too_long
FROM {{lineage_paths}} JOIN {{described_resources}} ON resource_id = child_id
WHERE chain_of_views AND type = 'model'

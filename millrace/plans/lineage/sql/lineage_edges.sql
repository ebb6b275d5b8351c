WITH resources AS {{described_resources}},
named AS (
    SELECT DISTINCT resource_id AS child_id, unnest(depends_on) AS parent_id
    FROM resources WHERE type NOT IN ('source', 'seed')
)
SELECT resource_id, parent_id,
       coalesce(parent_id IN (SELECT resource_id FROM resources), false) AS parent_known,
       coalesce(type = 'test' AND parent_id = depends_on[-1], false) AS is_primary_test
FROM resources LEFT JOIN named ON child_id = resource_id AND parent_id IS NOT NULL

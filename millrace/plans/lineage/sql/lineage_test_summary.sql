WITH resources AS {{described_resources}},
tests AS (
    SELECT depends_on[-1] AS tested_id,
           count(*) FILTER (regexp_matches(node_name, '^(unique|not_null)'))
               OVER (PARTITION BY depends_on[-1], nullif(tested_column, '')) AS key_tests
    FROM resources WHERE type = 'test'
)
SELECT resource_id, layer, count(tested_id) AS test_count,
       coalesce(bool_or(key_tests = 2), false) AS key_tested
FROM resources LEFT JOIN tests ON tested_id = resource_id
WHERE type = 'model'
GROUP BY ALL

WITH scoped AS (
    SELECT summary.*, is_described, unnest(['all', layer]) AS scope
    FROM {{lineage_test_summary}} summary JOIN lineage_nodes ON unique_id = resource_id
)
SELECT scope, count(resource_id) AS models, count(*) FILTER (is_described) AS documented_models,
       count(*) FILTER (test_count > 0) AS tested_models,
       coalesce(sum(test_count), 0)::BIGINT AS total_tests,
       (round(10000 * documented_models / nullif(models, 0)) / 100)::DECIMAL(5, 2) AS documented_pct,
       (round(10000 * tested_models / nullif(models, 0)) / 100)::DECIMAL(5, 2) AS tested_pct,
       (round(10000 * total_tests / nullif(models, 0)) / 10000)::DECIMAL(18, 4) AS tests_per_model
FROM (SELECT unnest(['all', 'staging', 'intermediate', 'marts', 'other']) AS scope)
LEFT JOIN scoped USING (scope)
GROUP BY scope

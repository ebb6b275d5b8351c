WITH found(rule_name, accepted) AS (
    SELECT rule_name, rule_name = 'direct_join_to_source' AND parent_id LIKE 'model.%.stg_%'
    FROM {{lineage_edge_audit}}
    UNION ALL SELECT rule_name, rule_name = 'model_fanout' AND resource_id LIKE 'model.commons.%'
    FROM {{lineage_fanout_audit}}
    UNION ALL SELECT rule_name, rule_name = 'undocumented_model' AND resource_id LIKE '%.rpt_%'
    FROM {{lineage_node_audit}}
    UNION ALL SELECT rule_name, false FROM {{lineage_directory_audit}}
    UNION ALL SELECT 'rejoined_upstream', false FROM {{lineage_rejoins}}
    UNION ALL SELECT 'chained_views', false FROM {{lineage_chained_views}} WHERE too_long
    UNION ALL SELECT 'missing_key_tests', false FROM {{lineage_test_summary}} WHERE NOT key_tested
), rules AS (
    SELECT unnest([
        'direct_join_to_source', 'marts_on_source', 'staging_on_marts', 'staging_on_staging',
        'exposure_on_view', 'model_fanout', 'source_fanout', 'multiple_sources_joined',
        'root_model', 'unused_source', 'undocumented_model', 'naming_violation',
        'staging_directory', 'layer_directory', 'source_directory', 'test_directory',
        'rejoined_upstream', 'chained_views', 'missing_key_tests']) AS rule_name
)
SELECT rule_name, count(accepted) AS findings, count(*) FILTER (accepted) AS excepted,
       if(findings > excepted, 'warn', 'pass') AS status
FROM rules LEFT JOIN found USING (rule_name)
GROUP BY rule_name

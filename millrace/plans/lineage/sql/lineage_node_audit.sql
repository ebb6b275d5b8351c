WITH links AS {{resource_links}},
judged AS (
    SELECT resource_id, layer,
           CASE layer WHEN 'staging' THEN 'stg_' WHEN 'intermediate' THEN 'int_'
                      WHEN 'marts' THEN 'dim_, fct_' ELSE 'rpt_' END AS allowed,
           type = 'model' AND resource_id NOT IN (SELECT child_id FROM links) AS root_model,
           type = 'source' AND resource_id NOT IN (SELECT parent_id FROM links) AS unused_source,
           type = 'model' AND NOT is_described AS undocumented_model,
           type = 'model' AND NOT list_contains(string_split(allowed, ', '), prefix)
               AS naming_violation
    FROM {{described_resources}}
)
SELECT rule_name, resource_id, layer,
       if(rule_name = 'naming_violation', allowed, NULL) AS allowed_prefixes
FROM judged UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (resource_id, layer, allowed))))
WHERE broken

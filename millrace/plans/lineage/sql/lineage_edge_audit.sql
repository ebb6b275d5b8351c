WITH judged AS (
    SELECT parent_id, child_id,
           c.type = 'model' AND list_has_all(list(p.type) OVER (PARTITION BY child_id),
                                             ['source', 'model']) AS direct_join_to_source,
           p.type = 'source' AND c.layer IN ('marts', 'intermediate') AS marts_on_source,
           p.type = 'model' AND p.layer IN ('marts', 'intermediate')
               AND c.type = 'model' AND c.layer = 'staging' AS staging_on_marts,
           p.layer = 'staging' AND c.layer = 'staging'
               AND list_has_all(['model', 'snapshot'], [p.type, c.type]) AS staging_on_staging,
           p.type = 'model' AND p.is_view AND c.type = 'exposure' AS exposure_on_view
    FROM {{resource_links}}
)
SELECT rule_name, parent_id, child_id
FROM judged UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (parent_id, child_id))))
WHERE broken

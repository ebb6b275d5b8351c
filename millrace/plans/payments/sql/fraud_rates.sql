SELECT dimension, group_value, count(isfraud) AS labelled, count(*) FILTER (isfraud = 1) AS frauds,
       coalesce(100 * frauds / nullif(labelled, 0), 0) AS fraud_pct
FROM (SELECT isfraud, COLUMNS('^(txn_type|name.*|days|hours|day_trans)$')::VARCHAR
      FROM {{payment_features}})
UNPIVOT (group_value FOR dimension IN (COLUMNS(* EXCLUDE isfraud)))
GROUP BY dimension, group_value

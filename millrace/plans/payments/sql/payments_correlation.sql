WITH features AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['step', 'amount', 'oldbalanceorg', 'newbalanceorig', 'oldbalancedest',
                  'newbalancedest', 'isfraud', 'isflaggedfraud', 'days', 'hours',
                  'day_trans'] AS names)
), cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS id,
                 COLUMNS(* EXCLUDE (txn_type, nameorig, namedest, booked_at))::DOUBLE
          FROM {{payment_features}})
    UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE id)))
), measured AS (
    SELECT a.name AS feature_a, b.name AS feature_b, count(*) AS pair_rows,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b USING (id)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(pair_rows, 0) AS pair_rows, correlation,
       coalesce(bool_or(abs(correlation) > 0.7) OVER (PARTITION BY feature_b), false) AS drop_b
FROM (SELECT a.name AS feature_a, b.name AS feature_b
      FROM features a JOIN features b ON a.place < b.place)
LEFT JOIN measured USING (feature_a, feature_b)

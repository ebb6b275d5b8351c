WITH numbers AS (
    FROM (SELECT scope, COLUMNS('^(step|amount|.*balance.*|is.*fraud)$')::DOUBLE FROM {{scoped_payments}})
    UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE scope)))
), wanted AS (
    SELECT scope, unnest(['step', 'amount', 'oldbalanceorg', 'newbalanceorig', 'oldbalancedest',
                          'newbalancedest', 'isfraud', 'isflaggedfraud']) AS column_name
    FROM (VALUES ('all'), ('fraud')) scopes(scope)
)
SELECT scope, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM wanted LEFT JOIN numbers USING (scope, column_name)
GROUP BY ALL

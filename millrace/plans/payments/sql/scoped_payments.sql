SELECT 'all' AS scope, * FROM {{payment_features}}
UNION ALL
SELECT 'fraud', * FROM {{payment_features}} WHERE isfraud = 1

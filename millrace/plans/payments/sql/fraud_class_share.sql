WITH classes AS (
    SELECT isfraud, count(*) AS row_count,
           coalesce(sum(amount::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS total_amount
    FROM {{payment_features}} GROUP BY isfraud
)
SELECT isfraud, row_count, 100 * row_count / sum(row_count) OVER () AS row_pct, total_amount,
       100 * total_amount::DOUBLE / (SELECT nullif(sum(total_amount), 0) FROM classes) AS amount_pct
FROM classes
WHERE isfraud IS NOT NULL

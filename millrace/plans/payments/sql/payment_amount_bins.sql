WITH cut AS (
    SELECT amount, isfraud, quantile_cont(amount, [0.25, 0.5, 0.75]) OVER () AS q
    FROM {{payment_features}}
)
SELECT CASE WHEN amount <= q[1] THEN 'Low' WHEN amount <= q[2] THEN 'Mid'
            WHEN amount <= q[3] THEN 'High' ELSE 'Very High' END AS band,
       count(*) AS row_count, min(amount) AS min_amount, max(amount) AS max_amount,
       sum(amount::DECIMAL(18, 2))::DECIMAL(28, 2) AS total_amount,
       count(*) FILTER (isfraud = 1) AS frauds,
       100 * frauds / nullif(count(isfraud), 0) AS fraud_pct
FROM cut
WHERE amount >= 0
GROUP BY band

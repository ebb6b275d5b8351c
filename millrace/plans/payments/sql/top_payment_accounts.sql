WITH roles AS (
    SELECT 'busy_senders' AS ranking, nameorig AS account, isfraud FROM payments
    UNION ALL SELECT 'busy_recipients', namedest, isfraud FROM payments
    UNION ALL SELECT 'risky_recipients', namedest, isfraud FROM payments
), accounts AS (
    SELECT ranking, account, count(*) AS row_count,
           coalesce(100 * count(*) FILTER (isfraud = 1) / nullif(count(isfraud), 0), 0) AS fraud_pct
    FROM roles WHERE account IS NOT NULL GROUP BY ALL
)
SELECT ranking,
       row_number() OVER (
           PARTITION BY ranking
           ORDER BY if(ranking = 'risky_recipients', fraud_pct, 0) DESC, row_count DESC, account
       )::INT AS place,
       account, row_count, fraud_pct
FROM accounts
QUALIFY place <= if(ranking = 'busy_senders', 5, 10)

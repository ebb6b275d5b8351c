WITH calendar AS (
    SELECT unnest(generate_series(min(o_orderdate::DATE), max(o_orderdate), INTERVAL 1 DAY))::DATE
               AS day
    FROM orders
)
SELECT strftime(day, '%Y%m%d')::INT AS day_key, day, strftime(day, '%Y%m')::INT AS month_key,
       year(day)::INT AS year, date_trunc('week', day)::DATE AS week_start,
       (date_trunc('quarter', day) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       count(o_orderkey) AS orders
FROM calendar LEFT JOIN orders ON o_orderdate::DATE = day
GROUP BY day

WITH sales AS (
    SELECT purchase_date AS day, coalesce(total, 0) AS total
    FROM vehicle_sales WHERE purchase_date IS NOT NULL
), padded AS (
    FROM sales
    UNION ALL
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE, 0 FROM sales
)
SELECT 'day' AS grain, day AS period_end, sum(total)::BIGINT AS total_sum FROM sales GROUP BY ALL
UNION ALL
SELECT 'week', day + ((8 - isodow(day)) % 7)::INT, sum(total)::BIGINT FROM padded GROUP BY ALL
UNION ALL
SELECT 'month', last_day(day), sum(total)::BIGINT FROM padded GROUP BY ALL

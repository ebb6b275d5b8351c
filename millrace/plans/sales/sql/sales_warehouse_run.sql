WITH mart AS {{sales_mart}},
grouped AS (
    SELECT *, unnest(['day', 'store', 'category', 'country', 'customer']) AS report,
           unnest([strftime(payment_date, '%Y-%m-%d'), store_id::VARCHAR, category_name, country,
                   customer_name]) AS group_value
    FROM mart
)
SELECT report, group_value, count(*) AS sales, count(DISTINCT customer_name) AS customers,
       count(amount) AS frequency, sum(amount)::DECIMAL(28, 2) AS monetary,
       if(report = 'customer',
          (SELECT max(payment_date) FROM mart)::DATE - min(payment_date)::DATE, NULL)::INTEGER AS recency
FROM grouped
GROUP BY report, group_value

SELECT *, total / nullif(qty, 0) AS unit_price, unit_price - price AS price_gap,
       price_gap / nullif(price, 0) AS deviation
FROM vehicle_sales

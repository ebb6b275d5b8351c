WITH calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS day
    FROM vehicle_sales
)
SELECT day AS calendar_date, strftime(day, '%Y%m')::INT AS month_key,
       year(day) = 2023 AND strftime(day, '%m-%d') IN (
           '01-01', '01-22', '02-18', '03-22', '04-07', '04-22', '04-23', '05-01',
           '05-18', '06-01', '06-04', '06-29', '07-19', '08-17', '09-28', '12-25') AS is_holiday,
       year(day) = 2023 AND strftime(day, '%m-%d') IN (
           '01-23', '03-22', '04-21', '04-23', '04-25', '04-26', '06-02', '12-26') AS is_joint_leave,
       count(sale_id) AS sale_count, coalesce(sum(total), 0)::BIGINT AS total_sum
FROM calendar LEFT JOIN vehicle_sales ON purchase_date = day
GROUP BY day

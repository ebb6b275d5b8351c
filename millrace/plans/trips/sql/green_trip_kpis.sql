WITH counted AS (
    SELECT unnest(['daily', 'monthly', 'payment_type', 'vendor']) AS mart,
           unnest([lpep_pickup_datetime::DATE::VARCHAR, month(lpep_pickup_datetime)::VARCHAR,
                   payment_type::VARCHAR, vendorid::VARCHAR]) AS group_value,
           trip_distance::DECIMAL(18, 2) AS distance, passenger_count::DECIMAL(18, 2) AS passengers,
           total_amount::DECIMAL(18, 2) AS amount
    FROM green_trips
    WHERE passenger_count >= 1 AND year(lpep_pickup_datetime) >= 2021
)
-- A mean is taken in whole hundredths, where a half is exact in floating point.
SELECT mart, group_value, count(distance) AS total_pickup,
       sum(distance)::DECIMAL(28, 2) AS total_trip_distance,
       (round(sum(distance) * 100 / count(distance)) / 100)::DECIMAL(18, 2) AS average_trip_distance,
       sum(passengers)::DECIMAL(28, 2) AS total_passenger,
       (round(sum(passengers) * 100 / count(passengers)) / 100)::DECIMAL(18, 2) AS average_passenger,
       sum(amount)::DECIMAL(28, 2) AS total_amount,
       (round(sum(amount) * 100 / count(amount)) / 100)::DECIMAL(18, 2) AS average_amount
FROM counted
GROUP BY mart, group_value

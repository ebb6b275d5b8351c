SELECT vendorid, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount,
       tip_amount, total_amount, payment_type, 'green' AS service_type
FROM green_trips
UNION ALL
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       store_and_fwd_flag, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount,
       tip_amount, total_amount, payment_type, 'yellow'
FROM yellow_trips

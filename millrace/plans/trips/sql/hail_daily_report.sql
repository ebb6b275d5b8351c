SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       count(*) FILTER (request_datetime::DATE = pickup_datetime::DATE
                        AND dropoff_datetime::DATE = pickup_datetime::DATE) AS same_day_trips,
       max(trip_miles) AS longest_miles
FROM hail_trips
GROUP BY pickup_date

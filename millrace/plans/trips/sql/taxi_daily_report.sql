SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       max(trip_distance) AS longest_distance
FROM {{taxi_trips_union}}
WHERE pickup_datetime >= TIMESTAMP '2021-02-01 00:00:00'
GROUP BY ALL

SELECT dispatching_base_num, pickup_date, grouping(dispatching_base_num) = 1 AS all_bases,
       grouping(pickup_date) = 1 AS all_dates, count(*) AS trips
FROM (SELECT dispatching_base_num, pickup_datetime::DATE AS pickup_date FROM hail_trips)
GROUP BY CUBE (dispatching_base_num, pickup_date)
HAVING count(*) > 0

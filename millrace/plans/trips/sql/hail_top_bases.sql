SELECT row_number() OVER (ORDER BY count(*) DESC, dispatching_base_num NULLS LAST)::INT AS place,
       false AS is_total, dispatching_base_num, count(*) AS trips
FROM hail_trips
GROUP BY dispatching_base_num
QUALIFY place <= 5
UNION ALL
SELECT 0, true, NULL, count(*) FROM hail_trips

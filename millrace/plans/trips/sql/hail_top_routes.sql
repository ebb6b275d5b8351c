SELECT row_number() OVER (ORDER BY count(*) DESC, pulocationid, dolocationid)::INT AS place,
       pulocationid, dolocationid, count(*) AS trips
FROM hail_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY place <= 5

SELECT DISTINCT member_id, rated_at::DATE AS metric_date, count(*) OVER fortnight AS ratings_14d,
       coalesce(sum(stars) OVER fortnight, 0)::BIGINT AS stars_14d
FROM ratings
WINDOW fortnight AS (PARTITION BY member_id ORDER BY rated_at::DATE
                     RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND CURRENT ROW)

WITH members AS {{member_table_replica}},
reviews AS (SELECT DISTINCT * FROM ratings),
member_reviews AS (FROM reviews JOIN members USING (member_id)),
built(model_name, row_count, failures) AS (
    SELECT 'members', count(*), count(*) - count(DISTINCT member_id) FROM members
    UNION ALL SELECT 'reviews', count(*), count(*) - count(stars) FROM reviews
    UNION ALL SELECT 'member_reviews', count(*), count(*) FILTER (stars NOT BETWEEN 1 AND 5)
              FROM member_reviews
    UNION ALL SELECT 'channel_totals', count(DISTINCT [channel]), 0 FROM reviews
    UNION ALL SELECT 'status_days', count(DISTINCT (club_status, rated_at::DATE)), 0 FROM member_reviews
    UNION ALL SELECT 'status_totals', count(DISTINCT [club_status]), 0 FROM member_reviews
),
gated AS (
    SELECT *, model_name LIKE 'status%'
              AND (SELECT failures > 0 FROM built WHERE model_name = 'member_reviews') AS skipped
    FROM built
)
SELECT model_name,
       CASE WHEN skipped THEN 'skipped' WHEN failures = 0 THEN 'pass'
            WHEN model_name = 'reviews' THEN 'warn' ELSE 'fail' END AS status,
       if(skipped, NULL, row_count) AS row_count, if(skipped, NULL, failures) AS failures
FROM gated

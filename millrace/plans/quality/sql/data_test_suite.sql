WITH counted(test_name, failures) AS (
    SELECT 'unique_rating_id', count(*)
    FROM (SELECT rating_id FROM ratings GROUP BY rating_id HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_rated_at', count(*) - count(rated_at) FROM ratings
    UNION ALL SELECT 'not_null_stars', count(*) - count(stars) FROM ratings
    UNION ALL SELECT 'accepted_channel', count(DISTINCT channel) FROM ratings
              WHERE channel NOT IN ('app', 'web', 'tablet', 'kiosk', 'phone', 'mail')
    UNION ALL SELECT 'member_exists', count(member_id)
              FROM ratings ANTI JOIN member_changes USING (member_id)
    UNION ALL SELECT 'stars_in_range', count(*) FROM ratings WHERE stars NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'web_message_not_empty', count(*) FROM ratings
              WHERE channel = 'web' AND message = ''
)
SELECT test_name, failures,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN test_name = 'not_null_stars' THEN 'warn'
            WHEN test_name = 'stars_in_range' AND failures <= 100 THEN 'warn'
            ELSE 'fail' END AS status
FROM counted

WITH newest(source_name, max_loaded_at, warn_hours) AS (
    SELECT 'ratings', max(rated_at), 12 FROM ratings
    UNION ALL SELECT 'fax_ratings', max(rated_at), 12 FROM ratings WHERE channel = 'fax'
    UNION ALL SELECT 'member_changes', max(changed_at), 1 FROM member_changes
    UNION ALL SELECT 'business_messages', max(sent_at), 12 FROM business_messages
)
SELECT source_name, max_loaded_at,
       date_diff('microsecond', max_loaded_at, TIMESTAMP '2024-04-15 06:00:00') / 1e6 AS age_seconds,
       CASE WHEN age_seconds <= warn_hours * 3600 THEN 'pass'
            WHEN age_seconds <= 48 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM newest

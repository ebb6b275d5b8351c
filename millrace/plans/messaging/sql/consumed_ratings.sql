-- What each consumer group reads. Which partition a key gets is open, so that and the offset are
-- left out.
WITH sent AS (
    SELECT CASE WHEN rated_at < '2024-03-16' THEN 1 WHEN rated_at < '2024-03-31' THEN 2 ELSE 3 END
               AS run_no, *
    FROM ratings
), consumed AS (
    SELECT 'archive' AS consumer_group, * FROM sent
    UNION ALL
    SELECT 'live', * FROM sent WHERE run_no > 1
)
SELECT consumer_group, run_no,
       if(member_id IS NULL, NULL,
          row_number() OVER (PARTITION BY consumer_group, member_id ORDER BY run_no, rating_id))
           AS key_position,
       * EXCLUDE (consumer_group, run_no)
FROM consumed

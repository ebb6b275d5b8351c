-- The cursor before a poll is the highest id that any earlier poll could see.
WITH visible AS (
    SELECT *, coalesce(date_trunc('week', ts), min(date_trunc('week', ts)) OVER ())::DATE AS poll_week
    FROM events
)
SELECT event_id, poll_week, ts, user_id, event_type
FROM visible
WHERE poll_week IS NOT NULL
QUALIFY coalesce(event_id > max(event_id) OVER (
    ORDER BY poll_week RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), true)

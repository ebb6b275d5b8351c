-- A member's last batch replaces all earlier ones, so only their very latest changes matter.
WITH newest AS (
    SELECT DISTINCT * FROM member_changes
    WHERE op IN ('r', 'c', 'u', 'd')
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY member_id)
)
SELECT log_pos, member_id, op AS change_flag, changed_at, after_row.email, after_row.club_status
FROM newest
QUALIFY NOT bool_or(op = 'd') OVER (PARTITION BY member_id)

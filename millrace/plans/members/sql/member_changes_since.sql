WITH since AS (
    SELECT DISTINCT * FROM member_changes
    WHERE log_pos > (SELECT min(log_pos) FROM member_changes WHERE changed_at >= '2024-03-20')
)
SELECT member_id, log_pos AS change_version,
       if(arg_min(op, log_pos) OVER member IN ('r', 'c'), 'I', 'U') AS change_operation,
       after_row.*, (SELECT max(log_pos) FROM member_changes) AS next_version
FROM since
WINDOW member AS (PARTITION BY member_id)
QUALIFY log_pos = max(log_pos) OVER member AND op <> 'd'

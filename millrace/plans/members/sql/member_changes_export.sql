WITH weekly AS (SELECT DISTINCT *, date_trunc('week', changed_at)::DATE AS poll_week FROM member_changes)
SELECT poll_week, member_id, log_pos AS change_version,
       if(arg_min(op, log_pos) OVER poll IN ('r', 'c'), 'I', 'U') AS change_operation,
       after_row.last_name, after_row.email, after_row.club_status
FROM weekly
WINDOW poll AS (PARTITION BY poll_week, member_id)
QUALIFY log_pos = max(log_pos) OVER poll AND op <> 'd'

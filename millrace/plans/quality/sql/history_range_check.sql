WITH intervals AS (
    SELECT DISTINCT log_pos, member_id, before_row.update_ts AS valid_from, changed_at AS valid_to
    FROM member_changes WHERE valid_from IS NOT NULL
)
SELECT *, lead(valid_from) OVER (PARTITION BY member_id ORDER BY valid_from, log_pos) AS next_from,
       CASE WHEN valid_from >= valid_to THEN 'empty' WHEN valid_to > next_from THEN 'overlap'
            WHEN valid_to < next_from THEN 'gap' END AS problem
FROM intervals
QUALIFY problem IS NOT NULL

SELECT member_id, log_pos, after_row.*
FROM (FROM member_changes
      QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY log_pos DESC) = 1)
WHERE op <> 'd'

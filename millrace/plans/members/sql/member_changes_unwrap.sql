SELECT log_pos, member_id, op, after_row.*, topic AS messagetopic,
       'shop change feed' AS messagesource, changed_at AS extract_ts, topic || '-raw' AS raw_topic
FROM member_changes
WHERE op <> 'd' AND after_row IS NOT NULL

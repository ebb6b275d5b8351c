-- Holds when the messages come in one batch, or in batches that follow the order of sending.
SELECT t.* EXCLUDE (sent_at, id), p.msg_offset AS profile_offset,
       title, genre, founded_year, contact, revenue
FROM (SELECT *, row_number() OVER () AS id FROM {{sent_transactions}}) t
JOIN {{profile_versions}} p ON p.business_id = t.business_id AND p.sent_at <= t.sent_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY p.msg_offset DESC, p.partition_no DESC) = 1
    AND NOT deleted

SELECT business_id, msg_offset, title, genre, founded_year, contact, revenue
FROM {{profile_versions}}
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY msg_offset DESC, partition_no DESC) = 1
    AND NOT deleted

SELECT topic, partition_no, msg_offset, sent_at, business_id, payload FROM business_messages

SELECT partition_no, msg_offset, business_id,
       try_strptime(doc ->> 'timestamp', '%Y-%m-%dT%H:%M:%S') AS event_time,
       if(json_type(doc, 'email_address') = 'VARCHAR', doc ->> 'email_address', NULL) AS email_address,
       try_cast(regexp_extract(json_extract(doc, 'card_number'), '^-?\d+$') AS INT) AS card_number,
       try_cast(json_extract(doc, 'amount')::VARCHAR AS DECIMAL(12, 2)) AS amount, sent_at
FROM {{decoded_messages}}
WHERE topic = 'business_transactions'
  AND strftime(event_time, '%Y-%m-%dT%H:%M:%S') = (doc ->> 'timestamp')

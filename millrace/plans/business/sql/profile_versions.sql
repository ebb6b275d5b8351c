SELECT business_id, msg_offset, partition_no, sent_at, payload IS NULL AS deleted,
       if(json_type(doc, 'title') = 'VARCHAR', doc ->> 'title', NULL) AS title,
       if(json_type(doc, 'genre') = 'VARCHAR', doc ->> 'genre', NULL) AS genre,
       try_cast(regexp_extract(json_extract(doc, 'year'), '^-?\d+$') AS INT) AS founded_year,
       if(json_type(doc, 'contact') = 'VARCHAR', doc ->> 'contact', NULL) AS contact,
       try_cast(json_extract(doc, 'revenue')::VARCHAR AS DOUBLE) AS revenue
FROM {{decoded_messages}}
WHERE topic = 'business_profiles' AND business_id IS NOT NULL
  AND (payload IS NULL OR doc IS NOT NULL)

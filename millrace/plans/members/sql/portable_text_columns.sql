SELECT log_pos, first_name || ' ' || last_name AS full_name, length(comments)::INT AS comment_length,
       replace(comments, ' ', '-') AS comment_slug, strpos(email, '@')::INT AS at_position,
       string_split(email, '@')[1] AS mailbox, string_split(email, '@')[-1] AS mail_domain,
       try_cast(regexp_extract(right(mailbox, 3), '^[0-9]+$') AS INT) AS mailbox_number,
       '''' || replace(last_name, '''', '''''') || '''' AS name_literal,
       (club_status = 'platinum')::VARCHAR AS is_platinum
FROM (SELECT DISTINCT log_pos, after_row.* FROM member_changes WHERE after_row IS NOT NULL)

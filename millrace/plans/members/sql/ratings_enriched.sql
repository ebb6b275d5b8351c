SELECT DISTINCT rating_id, member_id, stars, channel, message, rated_at,
       first_name, last_name, email, club_status
FROM ratings JOIN {{member_table_replica}} USING (member_id)

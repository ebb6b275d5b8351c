SELECT rating_id, member_id, stars,
       if(email IS NULL OR message IS NULL, 'general', 'unhappy-customers') AS alert_channel,
       '`' || email || '` just left a bad review' || chr(10) || '> ' || message AS alert_text
FROM {{ratings_enriched}}
WHERE stars <= 2 AND club_status = 'platinum'

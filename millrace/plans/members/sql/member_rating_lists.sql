SELECT member_id, string_agg(DISTINCT channel, ',' ORDER BY channel) AS channels,
       array_to_string((list(channel ORDER BY rated_at DESC, rating_id DESC)
                        FILTER (channel IS NOT NULL))[:3], '|') AS recent_channels,
       min(message) AS sample_message, bool_or(stars <= 2) AS any_unhappy
FROM (SELECT DISTINCT * FROM ratings)
WHERE member_id IS NOT NULL
GROUP BY member_id

WITH kept AS (FROM {{ratings_enriched}} WHERE channel IS NOT NULL)
SELECT time_bucket(INTERVAL 2 HOUR, rated_at) AS window_start, channel, count(*) AS rating_count
FROM kept
WHERE channel IN (SELECT channel FROM kept GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 5)
GROUP BY ALL

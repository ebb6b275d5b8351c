SELECT time_bucket(INTERVAL 2 HOUR, rated_at) AS window_start, club_status,
       count(*) AS rating_count, median(stars::DOUBLE) AS median_stars
FROM {{ratings_enriched}}
WHERE stars IS NOT NULL AND club_status IS NOT NULL
GROUP BY ALL

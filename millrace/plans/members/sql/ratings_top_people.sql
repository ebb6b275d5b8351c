WITH kept AS (FROM {{ratings_enriched}})
SELECT row_number() OVER (ORDER BY count(*) DESC, last_name)::INT AS place, last_name,
       count(*) AS rating_count, (SELECT count(*) FROM kept) AS total_ratings
FROM kept
WHERE last_name IS NOT NULL
GROUP BY last_name
QUALIFY place <= 5

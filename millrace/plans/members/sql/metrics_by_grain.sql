SELECT grain, date_trunc(grain, rated_at)::DATE AS period_start, channel, count(*) AS rating_count,
       coalesce(sum(stars) FILTER (message IS NOT NULL), 0)::BIGINT AS commented_stars,
       commented_stars / rating_count AS stars_per_rating
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ratings)
GROUP BY grain, period_start, channel

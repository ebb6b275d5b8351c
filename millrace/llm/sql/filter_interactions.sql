WITH RECURSIVE
split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           concat(
               if(len(words) < 100, 'A', ''),
               if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM split
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, strpos(filter_order, letter)::INTEGER AS step, letter AS filter_name
    FROM orders, letters WHERE length(filter_order) = 5
),
runs AS (
    SELECT *, contains(failed, filter_name) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, steps
),
counts AS (
    SELECT part, filter_order, step, filter_name,
           count(*) FILTER (NOT gone AND NOT fails) AS kept,
           count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant,
           count(*) FILTER (failed = filter_name) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM runs GROUP BY ALL
)
SELECT * EXCLUDE (filter_name),
       (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley, filter_name
FROM counts

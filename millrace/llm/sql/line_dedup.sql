WITH
split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, generate_subscripts(lines, 1)::INTEGER - 1 AS line_no, unnest(lines) AS line
    FROM split
),
sets AS (
    SELECT doc_id, line_no, list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS words
    FROM numbered
),
postings AS (
    SELECT doc_id, line_no, place, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place FROM sets)
),
matched AS (
    SELECT DISTINCT later.doc_id, later.line_no
    FROM postings later JOIN postings earlier USING (word)
    WHERE earlier.place < later.place
        AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.doc_id, later.line_no, earlier.place, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
),
removals AS (SELECT doc_id, list(line_no ORDER BY line_no) AS numbers FROM matched GROUP BY doc_id),
rests AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS rest
    FROM numbered ANTI JOIN matched USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT
    doc_id,
    CASE WHEN lines IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(len(lines), 0)::INTEGER AS n_lines,
    coalesce(numbers, []) AS removed_lines
FROM split LEFT JOIN removals USING (doc_id) LEFT JOIN rests USING (doc_id)

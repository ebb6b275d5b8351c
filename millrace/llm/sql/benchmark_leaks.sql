WITH
texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
),
split AS (
    SELECT is_item, id, text, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0),
sets AS (
    SELECT is_item, id, md5(text) AS version, list_distinct([
        array_to_string(words[first:first + width - 1], ' ')
        FOR first IN generate_series(1, len(words) - width + 1)
    ]) AS shingles
    FROM split, widths
    WHERE NOT is_item OR width = least(len(words), 5)
),
postings AS (SELECT is_item, id, version, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
runs AS (
    SELECT is_item, id, md5(text) AS version, unnest([
        array_to_string(words[first:first + 12], ' ') FOR first IN generate_series(1, len(words) - 12)
    ]) AS run
    FROM split
),
passages AS (
    SELECT DISTINCT doc.id AS doc_id, item.version, true AS has_run
    FROM runs doc JOIN runs item USING (run)
    WHERE item.is_item AND NOT doc.is_item
),
shared AS (
    SELECT doc.id AS doc_id, item.id AS item_id, item.version, item.size, count(*) AS hits
    FROM postings doc JOIN postings item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, item.id, item.version, item.size
),
leaks AS (
    SELECT doc_id, item_id, hits / size AS containment
    FROM shared LEFT JOIN passages USING (doc_id, version)
    WHERE 5 * hits >= 4 * size OR has_run
),
found AS (
    SELECT doc_id, list_sort(list_distinct(list(item_id))) AS item_ids, max(containment) AS containment
    FROM leaks
    GROUP BY doc_id
)
SELECT doc_id, containment IS NOT NULL AS contaminated, coalesce(item_ids, []) AS item_ids, containment
FROM documents LEFT JOIN found USING (doc_id)

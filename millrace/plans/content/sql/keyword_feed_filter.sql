SELECT doc_id, source, text
FROM documents
WHERE lang = 'en' AND regexp_matches(translate(text, 'CEIKLNOST', 'ceiklnost'), 'license|token')

WITH quotes AS (
    SELECT batch_date, fetched_at, subject,
           replace(regexp_extract(html, 'data-field="regularMarketPrice"[^>]*>([^<]*)', 1), ',', '')
               AS text,
           try_cast(regexp_extract(text, '^\s*([+-]?\d*\.?\d+)\s*$', 1) AS DOUBLE) AS price
    FROM scraped_pages
    WHERE kind = 'quote' AND subject IN ('KVQA', 'LMQB', 'ZNQC')
    QUALIFY scrape_id = max(scrape_id) OVER (PARTITION BY batch_date, fetched_at, subject)
)
SELECT fetched_at, batch_date, max(price) FILTER (subject = 'KVQA') AS kvqa,
       max(price) FILTER (subject = 'LMQB') AS lmqb, max(price) FILTER (subject = 'ZNQC') AS znqc
FROM quotes q
WHERE NOT EXISTS (FROM quotes p WHERE p.batch_date < q.batch_date AND p.fetched_at >= q.fetched_at)
GROUP BY ALL

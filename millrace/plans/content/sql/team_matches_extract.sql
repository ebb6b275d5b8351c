WITH pages AS (
    SELECT scrape_id, regexp_extract_all(html, '(?is)<tr\b.*?</tr>') AS trs
    FROM scraped_pages WHERE kind = 'matches'
), table_rows AS (
    SELECT scrape_id, row_no,
           [regexp_replace(replace(regexp_replace(td, '<[^>]*>', '', 'g'), '&amp;', '&'),
                           '^\s+|\s+$', '', 'g')
            FOR td IN regexp_extract_all(tr, '(?is)<td\b.*?</td>')] AS cells
    FROM (SELECT scrape_id, unnest(trs) AS tr, generate_subscripts(trs, 1)::INT AS row_no FROM pages)
)
SELECT scrape_id, row_no,
       try_strptime(regexp_extract(cells[1], '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y')::DATE AS match_date,
       cells[2] AS home_team, cells[3] AS score, cells[4] AS away_team,
       min(match_date) OVER () AS first_date, max(match_date) OVER () AS last_date
FROM table_rows
WHERE len(cells) >= 4 AND 'Brindlemoor Rovers' IN (cells[2], cells[4])

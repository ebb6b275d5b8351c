WITH polled AS (
    SELECT *, (modifieddate, businessentityid) AS mark,
           dense_rank() OVER (ORDER BY extract_date)::INT AS poll_no
    FROM {{newest_employee_rows}}
), cursors AS (
    SELECT poll_no, max(max(mark)) OVER (
        ORDER BY poll_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seen
    FROM polled
    GROUP BY poll_no
), replica AS (
    FROM polled JOIN cursors USING (poll_no)
    WHERE last_seen IS NULL OR mark > last_seen
    QUALIFY row_number() OVER (PARTITION BY businessentityid ORDER BY poll_no DESC) = 1
), actual AS (
    FROM polled QUALIFY poll_no = max(poll_no) OVER ()
)
SELECT businessentityid,
       CASE WHEN r.poll_no IS NULL THEN 'missing'
            WHEN a.poll_no IS NULL THEN 'gone'
            WHEN r.modifieddate = a.modifieddate AND r.jobtitle IS NOT DISTINCT FROM a.jobtitle
                 AND r.department IS NOT DISTINCT FROM a.department
                 AND r.rate IS NOT DISTINCT FROM a.rate THEN 'current'
            ELSE 'stale' END AS state,
       r.poll_no, r.modifieddate, r.jobtitle, r.department, r.rate
FROM replica AS r FULL JOIN actual AS a USING (businessentityid)

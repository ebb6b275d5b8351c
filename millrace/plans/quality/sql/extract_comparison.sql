WITH pairs AS (
    SELECT extract_date AS earlier_date, lead(extract_date) OVER (ORDER BY extract_date) AS later_date
    FROM employee_extracts GROUP BY extract_date
), contents AS (
    SELECT * EXCLUDE (row_id, extract_date), count(*) FILTER (extract_date = earlier_date) AS was,
           count(*) FILTER (extract_date = later_date) AS is_now
    FROM pairs JOIN employee_extracts ON extract_date BETWEEN earlier_date AND later_date
    GROUP BY ALL
)
SELECT earlier_date, later_date, sum(was - is_now)::BIGINT AS row_count_difference,
       count(*) FILTER (is_now = 0) AS only_earlier, count(*) FILTER (was = 0) AS only_later,
       count(*) - only_earlier - only_later AS in_both, only_earlier + only_later AS num_mismatched
FROM contents
GROUP BY earlier_date, later_date

SELECT CASE WHEN max(age) = 1 THEN 'joined' WHEN min(age) = 2 THEN 'left' ELSE 'stayed' END
           AS movement,
       businessentityid
FROM (SELECT *, dense_rank() OVER (ORDER BY extract_date DESC) AS age FROM employee_extracts)
WHERE age <= 2
GROUP BY businessentityid

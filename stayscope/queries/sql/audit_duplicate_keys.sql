SELECT * FROM (SELECT employee_number, count(*) AS duplicate_count FROM employee_raw GROUP BY ALL)
WHERE duplicate_count >= 2

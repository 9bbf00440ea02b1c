SELECT DISTINCT employee_number, dense_rank() OVER (ORDER BY employee_number) AS employee_key
FROM employee_raw
WHERE employee_number IS NOT NULL

SELECT 'employee_raw' AS table_name, 'unique' AS check_name, 'employee_number' AS column_name,
       count(*) AS violations
FROM (SELECT employee_number FROM employee_raw GROUP BY employee_number HAVING count(*) >= 2)
UNION ALL
SELECT 'dw_employee' AS table_name, 'unique' AS check_name, 'employee_number' AS column_name,
       count(*) AS violations
FROM (SELECT employee_number FROM dw_employee GROUP BY employee_number HAVING count(*) >= 2)
UNION ALL
SELECT 'dw_employee' AS table_name, 'unique' AS check_name, 'employee_key' AS column_name,
       count(*) AS violations
FROM (SELECT employee_key FROM dw_employee GROUP BY employee_key HAVING count(*) >= 2)
UNION ALL
SELECT 'dw_job' AS table_name, 'unique' AS check_name, 'job_key' AS column_name,
       count(*) AS violations
FROM (SELECT job_key FROM dw_job GROUP BY job_key HAVING count(*) >= 2)
UNION ALL
SELECT 'dw_fact' AS table_name, 'unique' AS check_name, 'snapshot_id' AS column_name,
       count(*) AS violations
FROM (SELECT snapshot_id FROM dw_fact GROUP BY snapshot_id HAVING count(*) >= 2)

SELECT 'dw_fact' AS table_name, 'foreign_key' AS check_name, 'employee_key' AS column_name,
       count(*) AS violations
FROM dw_fact ANTI JOIN dw_employee USING (employee_key)
UNION ALL
SELECT 'dw_fact' AS table_name, 'foreign_key' AS check_name, 'job_key' AS column_name,
       count(*) AS violations
FROM dw_fact ANTI JOIN dw_job USING (job_key)

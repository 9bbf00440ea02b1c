SELECT 'row_count' AS audit, NULL::VARCHAR AS item, count(*) AS row_count FROM employee_raw
UNION ALL
SELECT 'attrition_distribution', min(rtrim(attrition, ' ')), count(*)
FROM employee_raw GROUP BY lower(rtrim(attrition, ' '))
UNION ALL
SELECT 'duplicate_keys', employee_number::VARCHAR, count(*)
FROM employee_raw GROUP BY employee_number HAVING count(*) >= 2
UNION ALL
SELECT 'null_scan', 'employee_number', sum((employee_number IS NULL)::INTEGER)::BIGINT
FROM employee_raw
UNION ALL
SELECT 'null_scan', 'department', sum((department IS NULL)::INTEGER)::BIGINT
FROM employee_raw
UNION ALL
SELECT 'null_scan', 'job_role', sum((job_role IS NULL)::INTEGER)::BIGINT
FROM employee_raw
UNION ALL
SELECT 'null_scan', 'monthly_income', sum((monthly_income IS NULL)::INTEGER)::BIGINT
FROM employee_raw

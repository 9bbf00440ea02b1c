SELECT 'employee_raw' AS table_name, 'not_null' AS check_name, column_name,
       (SELECT count(*) FROM employee_raw) - filled AS violations
FROM (SELECT count(COLUMNS(*)) FROM employee_raw) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
WHERE column_name NOT IN ('education_field', 'standard_hours', 'employee_count', 'over18')

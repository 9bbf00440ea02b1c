SELECT 'employee_csv' AS table_name,
       if(column_type = 'VARCHAR', 'length', 'integer') AS check_name,
       column_name,
       count(*) FILTER (NOT fits) AS violations
FROM record_columns LEFT JOIN csv_values USING (column_name)
GROUP BY ALL

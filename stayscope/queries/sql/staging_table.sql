SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' ELSE 'int' END
           AS data_type,
       filled
FROM (SELECT count(COLUMNS(*)) FROM employee_raw) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
JOIN record_columns USING (column_name)

WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM employee_raw)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT column_name,
       count(name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       max(if(is_text, length(value), NULL))::INTEGER AS max_length,
       min(if(is_text, NULL, value)::BIGINT) AS min_value,
       max(if(is_text, NULL, value)::BIGINT) AS max_value
FROM (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM record_columns)
LEFT JOIN cells ON name = column_name
GROUP BY column_name, is_text

SELECT *,
       (row_number() OVER (ORDER BY employee_count DESC, attrition NULLS FIRST))::INTEGER
           AS list_position
FROM (
    SELECT min(rtrim(attrition, ' ')) AS attrition, count(*) AS employee_count
    FROM employee_raw GROUP BY lower(rtrim(attrition, ' '))
)

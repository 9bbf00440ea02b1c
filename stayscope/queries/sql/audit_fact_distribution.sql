SELECT *,
       (row_number() OVER (ORDER BY employees DESC, attrition NULLS FIRST))::INTEGER
           AS list_position
FROM (
    SELECT min(rtrim(attrition, ' ')) AS attrition, count(*) AS employees
    FROM dw_fact GROUP BY lower(rtrim(attrition, ' '))
)

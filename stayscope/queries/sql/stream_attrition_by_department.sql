WITH newest AS (
    SELECT * FROM timeline
    QUALIFY effective_at = max(effective_at) OVER (PARTITION BY employee_number)
)
SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct
FROM (
    SELECT lower(trim(department, ' ')) AS department, count(*) AS employees,
           count(*) FILTER (lower(trim(attrition, ' ')) = 'yes') AS attrition_yes
    FROM newest GROUP BY ALL
)

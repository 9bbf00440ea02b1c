SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct
FROM (
    SELECT min(department) AS department, count(*) AS employees,
           count(*) FILTER (lower(attrition) = 'yes') AS attrition_yes
    FROM loadable GROUP BY lower(department)
)

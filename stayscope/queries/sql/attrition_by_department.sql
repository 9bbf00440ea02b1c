SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct
FROM (
    SELECT department, count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM job_facts GROUP BY ALL
)

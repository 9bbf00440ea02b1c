SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct,
       (row_number() OVER (ORDER BY attrition_rate_pct DESC, employees DESC, department, job_role))
           ::INTEGER AS list_position
FROM (
    SELECT department, job_role, count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM job_facts GROUP BY ALL HAVING employees >= 15
)
QUALIFY list_position <= 10

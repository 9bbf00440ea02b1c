SELECT department, job_role, over_time, tenure_band, n AS employees, attrition_yes,
       (((20000 * attrition_yes + n) // nullif(2 * n, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS attrition_rate_pct,
       (((200 * income + sign(income) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_monthly_income
FROM (
    SELECT department, job_role, over_time, tenure_band, count(*) AS n,
           count(*) FILTER (has_left) AS attrition_yes, sum(monthly_income) AS income
    FROM job_facts
    GROUP BY CUBE (department, job_role, over_time, tenure_band)
)
WHERE n > 0

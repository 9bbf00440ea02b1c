SELECT *,
       product(1 - attrition_yes / employees)
           OVER (PARTITION BY over_time ORDER BY years_at_company) AS retained_share
FROM (
    SELECT over_time, years_at_company,
           count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM job_facts WHERE years_at_company >= 0 GROUP BY ALL
)

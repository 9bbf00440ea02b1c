WITH later AS (
    SELECT employee_number, attrition,
           if(lower(rtrim(over_time, ' ')) = 'yes', 30, 0)
           + if(job_satisfaction BETWEEN 1 AND 2, 20, 0)
           + if(work_life_balance BETWEEN 1 AND 2, 20, 0)
           + if(years_at_company <= 1, 10, 0) AS four_factor,
           four_factor + if(environment_satisfaction BETWEEN 1 AND 2, 10, 0)
               AS five_factor,
           ['Low', 'Medium', 'High', 'High'][1 + five_factor // 30] AS risk_bucket
    FROM single_clean
),
moves AS (
    SELECT staff.risk_bucket AS from_bucket,
           CASE lower(later.attrition) WHEN 'no' THEN later.risk_bucket WHEN 'yes' THEN 'Left'
                ELSE 'Unknown' END AS to_bucket,
           count(*) AS employees
    FROM current_staff AS staff LEFT JOIN later USING (employee_number)
    GROUP BY ALL
)
SELECT from_bucket, to_bucket, employees,
       (((20000 * employees + n) // nullif(2 * n, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS share_pct
FROM (SELECT *, sum(employees) OVER (PARTITION BY from_bucket) AS n FROM moves)

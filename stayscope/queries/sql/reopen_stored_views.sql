WITH rebuilt AS (
    SELECT * REPLACE (
        min(department) OVER (PARTITION BY lower(department)) AS department,
        min(job_role) OVER (PARTITION BY lower(job_role)) AS job_role,
        min(over_time) OVER (PARTITION BY lower(over_time)) AS over_time)
    FROM loadable
),
readings AS (
    SELECT 1 AS reading, * FROM current_staff
    UNION ALL BY NAME
    SELECT 2 AS reading, *,
           if(lower(over_time) = 'yes', 30, 0) + if(job_satisfaction IN (1, 2), 20, 0)
           + if(work_life_balance IN (1, 2), 20, 0) + if(years_at_company < 2, 10, 0) AS four_factor
    FROM rebuilt WHERE lower(attrition) = 'no'
)
SELECT reading, employee_number, department, job_role, over_time, years_at_company, monthly_income,
       job_satisfaction, work_life_balance, four_factor AS risk_score,
       dense_rank() OVER (PARTITION BY reading ORDER BY four_factor DESC) AS risk_rank
FROM readings
QUALIFY 25 >= row_number() OVER (
    PARTITION BY reading ORDER BY four_factor DESC, monthly_income, employee_number, snapshot_id)

WITH strata AS (
    SELECT department,
           count(*) FILTER (lower(over_time) = 'yes') AS n1,
           count(*) FILTER (lower(over_time) = 'yes' AND has_left) AS a,
           count(*) FILTER (lower(over_time) = 'no') AS n0,
           count(*) FILTER (lower(over_time) = 'no' AND has_left) AS c
    FROM job_facts
    WHERE lower(over_time) IN ('yes', 'no')
    GROUP BY department, job_role, job_level, years_at_company <= 1
)
SELECT department, sum(n1)::BIGINT AS overtime_employees, sum(n0)::BIGINT AS other_employees,
       (sum(a) / nullif(sum(n1), 0)) / nullif(sum(c) / nullif(sum(n0), 0), 0) AS crude_risk_ratio,
       sum(a * n0 / (n0 + n1)) / nullif(sum(c * n1 / (n0 + n1)), 0) AS adjusted_risk_ratio
FROM strata
GROUP BY department

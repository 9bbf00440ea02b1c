SELECT department, job_role, high_risk, medium_risk, low_risk,
       (((20000 * high_risk + n) // nullif(2 * n, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS high_risk_pct,
       high_risk_payroll
FROM (
    SELECT shown.department, shown.job_role, count(*) AS n,
           count(*) FILTER (risk_bucket = 'High') AS high_risk,
           count(*) FILTER (risk_bucket = 'Medium') AS medium_risk,
           count(*) FILTER (risk_bucket = 'Low') AS low_risk,
           sum(if(risk_bucket = 'High', monthly_income, 0))::BIGINT AS high_risk_payroll
    FROM current_staff JOIN shown_jobs AS shown USING (job_key)
    GROUP BY ALL
)

SELECT snapshot_id, employee_number, department, job_role, over_time, years_at_company,
       monthly_income, job_satisfaction, work_life_balance, four_factor AS risk_score,
       dense_rank() OVER (ORDER BY four_factor DESC) AS risk_rank
FROM current_staff

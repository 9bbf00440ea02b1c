SELECT snapshot_id, employee_number, department, job_role, over_time, business_travel,
       years_at_company, monthly_income, job_satisfaction, work_life_balance,
       environment_satisfaction, five_factor AS risk_score, risk_bucket
FROM current_staff

SELECT shown.department,
       (row_number() OVER (PARTITION BY shown.department
                           ORDER BY four_factor DESC, monthly_income, employee_number, snapshot_id))
           ::INTEGER AS list_position,
       employee_number, staff.job_role, monthly_income, four_factor AS risk_score,
       concat_ws(',', if(lower(shown.over_time) = 'yes', 'over_time', NULL),
                      if(job_satisfaction BETWEEN 1 AND 2, 'job_satisfaction', NULL),
                      if(work_life_balance BETWEEN 1 AND 2, 'work_life_balance', NULL),
                      if(years_at_company <= 1, 'years_at_company', NULL)) AS reasons
FROM current_staff AS staff JOIN shown_jobs AS shown USING (job_key)
QUALIFY list_position <= 25

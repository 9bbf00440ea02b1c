SELECT count(*) AS total_employees,
       sum((employee_number IS NULL)::INTEGER)::BIGINT AS null_employee_number,
       sum((department IS NULL)::INTEGER)::BIGINT AS null_department,
       sum((job_role IS NULL)::INTEGER)::BIGINT AS null_job_role,
       sum((monthly_income IS NULL)::INTEGER)::BIGINT AS null_monthly_income
FROM employee_raw

SELECT employee_number, employee_key, min(job_key) AS job_key,
       attrition, environment_satisfaction, job_involvement, job_satisfaction,
       relationship_satisfaction, work_life_balance, monthly_income, daily_rate, hourly_rate,
       monthly_rate, percent_salary_hike, stock_option_level, performance_rating,
       training_times_last_year, years_at_company, years_in_current_role,
       years_since_last_promotion, years_with_curr_manager, standard_hours
FROM loadable AS l
JOIN dw_employee USING (employee_number)
JOIN dw_job AS j
  ON lower(rtrim(j.department, ' ')) = lower(l.department)
 AND lower(rtrim(j.job_role, ' ')) = lower(l.job_role)
 AND j.job_level = l.job_level
 AND lower(rtrim(j.business_travel, ' ')) = lower(l.business_travel)
 AND lower(rtrim(j.over_time, ' ')) = lower(l.over_time)
 AND lower(rtrim(j.education_field, ' '))
     IS NOT DISTINCT FROM lower(l.education_field)
GROUP BY ALL

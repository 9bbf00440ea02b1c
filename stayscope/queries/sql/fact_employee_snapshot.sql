SELECT attrition, environment_satisfaction, job_involvement, job_satisfaction,
       relationship_satisfaction, work_life_balance, monthly_income, daily_rate, hourly_rate,
       monthly_rate, percent_salary_hike, stock_option_level, performance_rating,
       training_times_last_year, years_at_company, years_in_current_role,
       years_since_last_promotion, years_with_curr_manager, standard_hours
FROM loadable

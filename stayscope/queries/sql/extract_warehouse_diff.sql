WITH both_sides AS (
    (SELECT 'old' AS side, * FROM star_facts
     QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY employee_number))
    UNION ALL BY NAME
    SELECT 'new' AS side, * FROM loadable
),
records AS (
    SELECT side, employee_number,
           (age, lower(trim(gender, ' ')), lower(trim(marital_status, ' ')), distance_from_home,
            education, num_companies_worked, total_working_years) AS employee,
           (lower(trim(department, ' ')), lower(trim(job_role, ' ')), job_level,
            lower(trim(business_travel, ' ')), lower(trim(over_time, ' ')),
            lower(nullif(trim(education_field, ' '), ''))) AS job,
           (lower(trim(attrition, ' ')), environment_satisfaction, job_involvement,
            job_satisfaction, relationship_satisfaction, work_life_balance, monthly_income,
            daily_rate, hourly_rate, monthly_rate, percent_salary_hike, stock_option_level,
            performance_rating, training_times_last_year, years_at_company, years_in_current_role,
            years_since_last_promotion, years_with_curr_manager, standard_hours) AS fact
    FROM both_sides
)
SELECT employee_number,
       CASE WHEN count(*) = 1 THEN if(min(side) = 'new', 'added', 'removed')
            WHEN count(DISTINCT (employee, job, fact)) = 2 THEN 'changed'
            ELSE 'same' END AS status,
       if(count(*) = 2, count(DISTINCT employee) = 2, NULL) AS employee_changed,
       if(count(*) = 2, count(DISTINCT job) = 2, NULL) AS job_changed,
       if(count(*) = 2, count(DISTINCT fact) = 2, NULL) AS fact_changed
FROM records
GROUP BY employee_number

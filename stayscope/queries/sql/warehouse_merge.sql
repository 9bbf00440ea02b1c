WITH people AS (
    SELECT employee_number, age, gender, marital_status, distance_from_home, education,
           num_companies_worked, total_working_years
    FROM loadable
    UNION ALL BY NAME
    SELECT * EXCLUDE (employee_key) FROM dw_employee ANTI JOIN loadable USING (employee_number)
),
offered AS (
    SELECT l.*, min(job_key) AS job_key
    FROM loadable AS l LEFT JOIN dw_job AS j
      ON lower(rtrim(j.department, ' ')) = lower(l.department)
     AND lower(rtrim(j.job_role, ' ')) = lower(l.job_role)
     AND j.job_level = l.job_level
     AND lower(rtrim(j.business_travel, ' ')) = lower(l.business_travel)
     AND lower(rtrim(j.over_time, ' ')) = lower(l.over_time)
     AND lower(rtrim(j.education_field, ' ')) IS NOT DISTINCT FROM lower(l.education_field)
    GROUP BY ALL
),
-- How a new job spells each label: as the dimension does, or else as the extract does.
spellings AS (
    SELECT name, lower(rtrim(label, ' ')) AS folded,
           first(rtrim(label, ' ') ORDER BY is_new, rtrim(label, ' ')) AS shown
    FROM (SELECT false AS is_new, * FROM dw_job UNION ALL BY NAME SELECT true AS is_new, * FROM loadable)
    UNPIVOT (label FOR name IN (department, job_role, business_travel, over_time, education_field))
    GROUP BY ALL
),
replaced AS (
    SELECT employee_number, max(snapshot_id) AS snapshot_id
    FROM dw_fact JOIN dw_employee USING (employee_key) SEMI JOIN loadable USING (employee_number)
    GROUP BY ALL
),
incoming AS (
    SELECT offered.* EXCLUDE (
               department, job_role, job_level, business_travel, over_time, education_field),
           dw_job.* EXCLUDE (job_key)
    FROM offered JOIN dw_job USING (job_key)
    UNION ALL BY NAME
    SELECT * REPLACE (
        (SELECT shown FROM spellings WHERE name = 'department' AND folded = lower(department))
            AS department,
        (SELECT shown FROM spellings WHERE name = 'job_role' AND folded = lower(job_role))
            AS job_role,
        (SELECT shown FROM spellings WHERE name = 'business_travel'
            AND folded = lower(business_travel)) AS business_travel,
        (SELECT shown FROM spellings WHERE name = 'over_time' AND folded = lower(over_time))
            AS over_time,
        (SELECT shown FROM spellings WHERE name = 'education_field'
            AND folded = lower(education_field)) AS education_field)
    FROM offered WHERE job_key IS NULL
),
merged AS (
    SELECT *, if(snapshot_id IS NULL, 'inserted', 'replaced') AS merge_action
    FROM incoming LEFT JOIN replaced USING (employee_number)
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action
    FROM (SELECT * FROM dw_fact ANTI JOIN replaced USING (snapshot_id))
    LEFT JOIN dw_job USING (job_key) LEFT JOIN dw_employee USING (employee_key)
)
SELECT snapshot_id AS old_snapshot_id, people.*,
       department, job_role, job_level, business_travel, over_time, education_field,
       attrition, environment_satisfaction, job_involvement, job_satisfaction,
       relationship_satisfaction, work_life_balance, monthly_income, daily_rate, hourly_rate,
       monthly_rate, percent_salary_hike, stock_option_level, performance_rating,
       training_times_last_year, years_at_company, years_in_current_role,
       years_since_last_promotion, years_with_curr_manager, standard_hours, merge_action
FROM merged LEFT JOIN people ON people.employee_number = merged.employee_number

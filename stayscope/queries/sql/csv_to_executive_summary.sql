WITH unrepeated AS (
    SELECT * FROM csv_imported QUALIFY count(*) OVER (PARTITION BY employee_number) = 1
),
loaded AS (
    SELECT *, lower(trim(attrition, ' ')) = 'yes' AS has_left FROM unrepeated
    WHERE COLUMNS(* EXCLUDE (education_field, standard_hours, employee_count, over18)) IS NOT NULL
)
SELECT n AS total_employees, attrition_yes,
       (((20000 * attrition_yes + n) // nullif(2 * n, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS attrition_rate_pct,
       (((200 * income + sign(income) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_monthly_income,
       (((200 * tenure + sign(tenure) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_years_at_company,
       (((200 * balance + sign(balance) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_worklife_balance,
       (((200 * satisfaction + sign(satisfaction) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_job_satisfaction
FROM (
    SELECT count(*) AS n, sum(has_left::INTEGER)::BIGINT AS attrition_yes,
           sum(monthly_income) AS income, sum(years_at_company) AS tenure,
           sum(work_life_balance) AS balance, sum(job_satisfaction) AS satisfaction
    FROM loaded
)

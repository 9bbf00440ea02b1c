WITH closings AS (
    SELECT *, month_start + INTERVAL 1 MONTH AS ends_at, unnest(['reported', 'restated']) AS basis
    FROM (SELECT DISTINCT date_trunc('month', effective_at)::DATE AS month_start FROM usable_changes)
),
records AS (
    SELECT month_start, basis, known.* EXCLUDE (change_id, effective_at, entered_at)
    FROM closings
    JOIN (SELECT * FROM usable_changes UNION ALL BY NAME SELECT * FROM single_raw) AS known
      ON change_id IS NULL OR effective_at < ends_at AND (basis = 'restated' OR entered_at < ends_at)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY month_start, basis, employee_number
        ORDER BY effective_at DESC NULLS LAST, change_id DESC)
),
totals AS (
    SELECT month_start, basis, count(*) AS n,
           count(*) FILTER (lower(trim(attrition, ' ')) = 'yes') AS attrition_yes,
           sum(monthly_income) AS income, sum(years_at_company) AS tenure,
           sum(work_life_balance) AS balance, sum(job_satisfaction) AS satisfaction
    FROM records
    WHERE COLUMNS(* EXCLUDE (education_field, standard_hours, employee_count, over18)) IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, basis, coalesce(n, 0) AS total_employees, attrition_yes,
       (((20000 * attrition_yes + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS attrition_rate_pct,
       (((200 * income + sign(income) * n) // (2 * n))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_monthly_income,
       (((200 * tenure + sign(tenure) * n) // (2 * n))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_years_at_company,
       (((200 * balance + sign(balance) * n) // (2 * n))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_worklife_balance,
       (((200 * satisfaction + sign(satisfaction) * n) // (2 * n))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_job_satisfaction,
       coalesce(everyone, 0) - total_employees AS incomplete_employees
FROM closings
LEFT JOIN totals USING (month_start, basis)
LEFT JOIN (SELECT month_start, basis, count(*) AS everyone FROM records GROUP BY ALL)
    USING (month_start, basis)

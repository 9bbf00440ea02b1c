WITH scored AS (
    SELECT change_id, employee_number, effective_at,
           if(lower(trim(over_time, ' ')) = 'yes', 30, 0)
           + if(job_satisfaction BETWEEN 1 AND 2, 20, 0)
           + if(work_life_balance BETWEEN 1 AND 2, 20, 0)
           + if(environment_satisfaction BETWEEN 1 AND 2, 10, 0)
           + if(years_at_company <= 1, 10, 0) AS risk_score,
           risk_score >= 60 AND (lower(trim(attrition, ' ')) = 'no') IS TRUE AS is_high
    FROM timeline
)
SELECT * EXCLUDE (is_high), lag(risk_score) OVER in_order AS previous_score
FROM scored
WINDOW in_order AS (PARTITION BY employee_number ORDER BY effective_at)
QUALIFY is_high AND NOT lag(is_high, 1, false) OVER in_order

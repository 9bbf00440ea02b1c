SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct
FROM (
    SELECT 'v_attrition_overall' AS view_name, NULL::VARCHAR AS segment, NULL::VARCHAR AS job_role,
           count(*) AS employees, sum(has_left::INTEGER)::BIGINT AS attrition_yes
    FROM facts
    UNION ALL
    SELECT 'v_attrition_by_tenure_band', tenure_band, NULL, count(*), count(*) FILTER (has_left)
    FROM facts GROUP BY ALL
    UNION ALL
    SELECT 'v_attrition_by_department', department, NULL, count(*), count(*) FILTER (has_left)
    FROM job_facts GROUP BY ALL
    UNION ALL
    SELECT 'v_attrition_by_jobrole', department, job_role, count(*), count(*) FILTER (has_left)
    FROM job_facts GROUP BY ALL
    UNION ALL
    SELECT 'v_attrition_by_overtime', over_time, NULL, count(*), count(*) FILTER (has_left)
    FROM job_facts GROUP BY ALL
)

WITH both_sides AS (
    SELECT true AS is_old, department, attrition FROM dw_fact JOIN dw_job USING (job_key)
    UNION ALL
    SELECT false, department, attrition FROM loadable
),
counts AS (
    SELECT lower(trim(department, ' ')) AS department,
           count(*) FILTER (is_old) AS old_n,
           count(*) FILTER (NOT is_old) AS new_n,
           count(*) FILTER (is_old AND lower(trim(attrition, ' ')) = 'yes') AS old_left,
           count(*) FILTER (NOT is_old AND lower(trim(attrition, ' ')) = 'yes') AS new_left
    FROM both_sides GROUP BY ALL
)
SELECT department, old_n AS old_employees, new_n AS new_employees,
       (((20000 * old_left + old_n) // nullif(2 * old_n, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS old_rate_pct,
       (((20000 * new_left + new_n) // nullif(2 * new_n, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS new_rate_pct,
       (new_rate_pct - old_rate_pct)::DECIMAL(5, 2) AS change_points
FROM counts

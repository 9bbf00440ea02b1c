WITH hired AS (
    SELECT effective_at AS hired_at, lower(trim(department, ' ')) AS department,
           min(if(lower(trim(attrition, ' ')) = 'yes', effective_at, NULL))
               OVER (PARTITION BY employee_number) AS left_at
    FROM timeline ANTI JOIN employee_raw USING (employee_number)
    QUALIFY effective_at = min(effective_at) OVER (PARTITION BY employee_number)
),
counts AS (
    SELECT date_trunc('month', hired_at)::DATE AS hire_month, department, horizon_days,
           count(*) AS hires,
           count(*) FILTER (left_at <= hired_at + to_days(horizon_days)) AS attrition_yes
    FROM (SELECT *, unnest([30, 90, 180]) AS horizon_days FROM hired)
    WHERE hired_at + to_days(horizon_days) <= (SELECT max(effective_at) FROM timeline)
    GROUP BY ALL
)
SELECT *,
       (((20000 * attrition_yes + hires) // (2 * hires))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS attrition_rate_pct
FROM counts

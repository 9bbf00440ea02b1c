WITH records AS (
    SELECT employee_number, effective_at, lower(trim(department, ' ')) AS department,
           lower(trim(attrition, ' ')) AS attrition
    FROM (
        SELECT * FROM timeline
        UNION ALL BY NAME
        SELECT *, TIMESTAMP '0001-01-01' - INTERVAL 1 YEAR AS effective_at FROM single_raw
    )
),
employee_months AS (
    SELECT employee_number,
           unnest((SELECT list(DISTINCT date_trunc('month', effective_at)) FROM timeline))
               ::TIMESTAMP AS opens_at
    FROM (SELECT DISTINCT employee_number FROM records)
),
counts AS (
    SELECT m.opens_at::DATE AS month_start, opening.department, count(*) AS employees,
           count(*) FILTER (closing.attrition = 'yes') AS attrition_yes
    FROM employee_months AS m
    ASOF JOIN records AS opening
      ON opening.employee_number = m.employee_number AND opening.effective_at < m.opens_at
    ASOF JOIN records AS closing
      ON closing.employee_number = m.employee_number
     AND closing.effective_at < m.opens_at + INTERVAL 1 MONTH
    WHERE opening.attrition = 'no'
    GROUP BY ALL
)
SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct
FROM counts

WITH placed AS (
    SELECT *, 10 * (rank() OVER (ORDER BY monthly_income) - 1) // count(*) OVER () AS tenths
    FROM facts
)
SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct
FROM (
    SELECT (1 + tenths)::INTEGER AS income_decile,
           min(monthly_income) AS min_income, max(monthly_income) AS max_income,
           count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM placed GROUP BY ALL
)

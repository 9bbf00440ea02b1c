SELECT risk_bucket, n AS employees,
       (((200 * points + sign(points) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(10, 2) AS avg_risk_score,
       (((200 * income + sign(income) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_monthly_income,
       (((200 * tenure + sign(tenure) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(10, 2) AS avg_years_at_company
FROM (
    SELECT risk_bucket, count(*) AS n, sum(five_factor) AS points, sum(monthly_income) AS income,
           sum(years_at_company) AS tenure
    FROM current_staff GROUP BY ALL
)

SELECT over_time, n AS employees, attrition_yes,
       (((20000 * attrition_yes + n) // nullif(2 * n, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS attrition_rate_pct,
       (((200 * satisfaction + sign(satisfaction) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(10, 2) AS avg_job_satisfaction,
       (((200 * balance + sign(balance) * n) // nullif(2 * n, 0))::BIGINT * 0.01)
           ::DECIMAL(10, 2) AS avg_worklife_balance,
       (row_number() OVER (ORDER BY attrition_rate_pct DESC, over_time))::INTEGER AS list_position
FROM (
    SELECT over_time, count(*) AS n, count(*) FILTER (has_left) AS attrition_yes,
           sum(job_satisfaction) AS satisfaction, sum(work_life_balance) AS balance
    FROM job_facts GROUP BY ALL
)

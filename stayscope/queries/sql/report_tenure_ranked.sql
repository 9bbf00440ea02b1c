SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct,
       (row_number() OVER (ORDER BY employees DESC, tenure_band))
           ::INTEGER AS list_position
FROM (
    SELECT tenure_band, count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM facts GROUP BY ALL
)

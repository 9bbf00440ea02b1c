SELECT n AS total_employees, attrition_yes,
       (((20000 * attrition_yes + n) // nullif(2 * n, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS attrition_rate_pct
FROM (SELECT count(*) AS n, sum(has_left::INTEGER)::BIGINT AS attrition_yes FROM facts)

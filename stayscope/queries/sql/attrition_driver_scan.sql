SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct,
       attrition_yes / employees / (SELECT nullif(avg(has_left::INTEGER), 0) FROM star_facts)
           AS lift
FROM (
    SELECT attribute, attribute_value,
           count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM attribute_facts GROUP BY ALL HAVING employees >= 15
)

SELECT *,
       (((20000 * high_risk + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS high_risk_pct,
       high_risk / employees
           / (SELECT nullif(avg((five_factor >= 60)::INTEGER), 0) FROM current_staff)
           AS ratio_to_overall
FROM (
    SELECT attribute, attribute_value, count(*) AS employees,
           count(*) FILTER (five_factor >= 60) AS high_risk
    FROM (
        SELECT five_factor, lower(rtrim(gender, ' ')) AS gender,
               lower(rtrim(marital_status, ' ')) AS marital_status,
               if(age >= 40, '40 or over', 'under 40') AS age
        FROM current_staff
    ) UNPIVOT (attribute_value FOR attribute IN (gender, marital_status, age))
    GROUP BY ALL
)

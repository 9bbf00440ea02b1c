WITH terms AS (
    SELECT has_left,
           'business_travel=' || lower(rtrim(business_travel, ' ')) AS t1,
           'department=' || lower(rtrim(department, ' ')) AS t2,
           'environment_satisfaction=' || environment_satisfaction AS t3,
           'job_level=' || job_level AS t4,
           'job_satisfaction=' || job_satisfaction AS t5,
           'over_time=' || lower(rtrim(over_time, ' ')) AS t6,
           'stock_option_level=' || stock_option_level AS t7,
           'work_life_balance=' || work_life_balance AS t8
    FROM facts JOIN dw_job USING (job_key)
),
patterns AS (
    SELECT concat_ws(';', t1, t2, t3, t4, t5, t6, t7, t8) AS conditions,
           list_count([t1, t2, t3, t4, t5, t6, t7, t8])::INTEGER AS condition_count,
           count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM terms
    GROUP BY CUBE (t1, t2, t3, t4, t5, t6, t7, t8)
)
SELECT *,
       (((20000 * attrition_yes + employees) // nullif(2 * employees, 0))::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS attrition_rate_pct
FROM patterns
WHERE condition_count > 0 AND attrition_yes > 0 AND employees >= 15
  AND 100 * employees >= (SELECT count(*) FROM terms)
  AND 2 * attrition_yes * (SELECT count(*) FROM terms)
      >= 3 * employees * (SELECT count(*) FROM terms WHERE has_left)

SELECT date_trunc('week', effective_at)::DATE AS week_start,
       lower(trim(department, ' ')) AS department,
       count(*) AS exits,
       count(*) FILTER (years_at_company <= 1) AS early_exits,
       count(*) FILTER (lower(trim(over_time, ' ')) = 'yes') AS overtime_exits,
       count(*) FILTER (entered_at - effective_at > INTERVAL 7 DAY) AS late_exits
FROM usable_changes
WHERE lower(trim(attrition, ' ')) = 'yes'
GROUP BY ALL

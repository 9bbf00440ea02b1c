SELECT department, remedies,
       count(*) FILTER (five_factor >= 60) AS high_risk,
       count(*) FILTER (five_factor >= 60 AND remedied < five_factor) AS reached,
       count(*) FILTER (remedied >= 60) AS still_high,
       count(*) FILTER (five_factor >= 60 AND remedied BETWEEN 30 AND 59) AS to_medium,
       count(*) FILTER (five_factor >= 60 AND remedied < 30) AS to_low
FROM (
    SELECT shown.department, five_factor,
           concat_ws(',', if(mix & 1 > 0, 'over_time', NULL),
                     if(mix & 2 > 0, 'job_satisfaction', NULL),
                     if(mix & 4 > 0, 'work_life_balance', NULL),
                     if(mix & 8 > 0, 'environment_satisfaction', NULL)) AS remedies,
           if(mix & 1 = 0 AND lower(shown.over_time) = 'yes', 30, 0)
           + if(mix & 2 = 0 AND job_satisfaction IN (1, 2), 20, 0)
           + if(mix & 4 = 0 AND work_life_balance IN (1, 2), 20, 0)
           + if(mix & 8 = 0 AND environment_satisfaction IN (1, 2), 10, 0)
           + if(years_at_company < 2, 10, 0) AS remedied
    FROM (SELECT *, unnest(range(1, 16)) AS mix FROM current_staff)
    JOIN shown_jobs AS shown USING (job_key)
)
GROUP BY ALL

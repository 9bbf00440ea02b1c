WITH roles AS (
    SELECT department, job_role, count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM job_facts GROUP BY ALL
),
parts AS (
    SELECT *, attrition_yes / employees AS p, 1.96::DOUBLE AS z, employees::DOUBLE AS n,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin,
           sum(attrition_yes) OVER () / sum(employees) OVER () AS company
    FROM roles
)
SELECT department, job_role, employees, attrition_yes,
       if(p = 0, 0, centre - margin) AS lower_share,
       if(p = 1, 1, centre + margin) AS upper_share,
       if(lower_share > company, 'above', if(upper_share < company, 'below', 'unclear')) AS verdict
FROM parts

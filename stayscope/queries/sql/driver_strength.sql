WITH observed AS (
    SELECT attribute, count(*) AS n, count(*) FILTER (has_left) AS leavers,
           (SELECT avg(has_left::INTEGER) FROM star_facts) AS p
    FROM attribute_facts GROUP BY attribute, attribute_value
),
attributes AS (
    SELECT unnest([
        'department', 'job_role', 'job_level', 'business_travel', 'over_time', 'education_field',
        'marital_status', 'education', 'stock_option_level', 'environment_satisfaction',
        'job_involvement', 'job_satisfaction', 'relationship_satisfaction', 'work_life_balance'
    ]) AS attribute
)
SELECT attribute, count(n) AS value_count,
       CASE WHEN count(n) >= 2 AND min(p) > 0 AND min(p) < 1 THEN
           sum((leavers - n * p) ** 2 / (n * p) + (n - leavers - n * (1 - p)) ** 2 / (n * (1 - p)))
       END AS chi_square,
       sqrt(chi_square / sum(n)) AS cramers_v
FROM attributes LEFT JOIN observed USING (attribute)
GROUP BY attribute

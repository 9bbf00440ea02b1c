WITH sizes AS (
    SELECT 'dim_job' AS table_name, (SELECT count(*) FROM dw_job) AS standing,
           count(DISTINCT (lower(department), lower(job_role), job_level, lower(business_travel),
                           lower(over_time), lower(education_field))) AS rebuilt
    FROM loadable
    UNION ALL
    SELECT 'dim_employee', (SELECT count(*) FROM dw_employee), count(*) FROM loadable
    UNION ALL
    SELECT 'fact_employee_snapshot', (SELECT count(*) FROM dw_fact), count(*) FROM loadable
),
first_offer AS (
    SELECT *, (SELECT count(*) FROM employee_raw) - (SELECT count(*) FROM loadable) AS bad_rows
    FROM sizes
)
SELECT 1 AS attempt, table_name, if(bad_rows > 0, 'refused', 'loaded') AS status, bad_rows,
       if(bad_rows > 0, standing, rebuilt) AS row_count
FROM first_offer
UNION ALL
SELECT 2, table_name, 'loaded', 0, rebuilt FROM sizes

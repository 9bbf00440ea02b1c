SELECT 'environment_satisfaction' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (environment_satisfaction NOT IN (1, 2, 3, 4)) AS violations
FROM employee_raw WHERE environment_satisfaction IS NOT NULL
UNION ALL
SELECT 'job_involvement' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (job_involvement NOT IN (1, 2, 3, 4)) AS violations
FROM employee_raw WHERE job_involvement IS NOT NULL
UNION ALL
SELECT 'job_satisfaction' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (job_satisfaction NOT IN (1, 2, 3, 4)) AS violations
FROM employee_raw WHERE job_satisfaction IS NOT NULL
UNION ALL
SELECT 'relationship_satisfaction' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (relationship_satisfaction NOT IN (1, 2, 3, 4)) AS violations
FROM employee_raw WHERE relationship_satisfaction IS NOT NULL
UNION ALL
SELECT 'work_life_balance' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (work_life_balance NOT IN (1, 2, 3, 4)) AS violations
FROM employee_raw WHERE work_life_balance IS NOT NULL
UNION ALL
SELECT 'age' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (age < 18 OR age > 100) AS violations
FROM employee_raw WHERE age IS NOT NULL
UNION ALL
SELECT 'monthly_income' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (monthly_income <= 0) AS violations
FROM employee_raw WHERE monthly_income IS NOT NULL
UNION ALL
SELECT 'years_at_company' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (years_at_company NOT BETWEEN 0 AND total_working_years) AS violations
FROM employee_raw WHERE years_at_company IS NOT NULL AND total_working_years IS NOT NULL
UNION ALL
SELECT 'years_in_current_role' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (years_in_current_role NOT BETWEEN 0 AND years_at_company) AS violations
FROM employee_raw WHERE years_in_current_role IS NOT NULL AND years_at_company IS NOT NULL

SELECT month_start, department, count(*) AS row_count
FROM (
    SELECT date_trunc('month', effective_at)::DATE AS month_start,
           coalesce(lower(trim(department, ' ')), '') AS department
    FROM employee_changes
    WHERE employee_number IS NOT NULL AND effective_at IS NOT NULL
)
GROUP BY CUBE (month_start, department)
HAVING row_count > 0

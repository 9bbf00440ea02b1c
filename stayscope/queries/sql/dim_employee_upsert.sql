WITH standing AS (SELECT * EXCLUDE (employee_key) FROM dw_employee),
altered AS (
    SELECT employee_number, age, gender, marital_status, distance_from_home, education,
           num_companies_worked, total_working_years
    FROM loadable
    EXCEPT
    SELECT * FROM standing
)
SELECT *,
       if(employee_number IN (SELECT employee_number FROM standing), 'updated', 'inserted')
           AS merge_action
FROM altered
UNION ALL
SELECT *, 'unchanged' FROM standing ANTI JOIN altered USING (employee_number)

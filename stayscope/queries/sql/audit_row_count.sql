SELECT count(*) AS total_employees FROM employee_raw

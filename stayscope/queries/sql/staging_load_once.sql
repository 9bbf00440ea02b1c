SELECT * FROM employee_raw

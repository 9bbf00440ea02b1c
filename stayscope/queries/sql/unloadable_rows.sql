SELECT * FROM employee_raw ANTI JOIN loadable USING (employee_number)

SELECT employee_number, age, gender, marital_status, distance_from_home, education,
       num_companies_worked, total_working_years
FROM loadable

SELECT file_id, line_text
FROM employee_csv ANTI JOIN csv_accepted USING (file_id, line_no)
WHERE line_no > 1 AND line_text != ''

SELECT * FROM (VALUES
    ('dim_employee', (SELECT count(*) FROM dw_employee)),
    ('dim_job', (SELECT count(*) FROM dw_job)),
    ('fact_employee_snapshot', (SELECT count(*) FROM dw_fact))
) AS sizes (table_name, row_count)

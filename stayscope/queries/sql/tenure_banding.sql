SELECT snapshot_id, employee_key, years_at_company, tenure_band FROM facts

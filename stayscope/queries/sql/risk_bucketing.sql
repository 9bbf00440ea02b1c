SELECT snapshot_id, employee_number, five_factor AS risk_score, risk_bucket FROM current_staff

WITH newest AS (
    SELECT * EXCLUDE (change_id, effective_at, entered_at), change_id, effective_at
    FROM timeline
    QUALIFY effective_at = max(effective_at) OVER (PARTITION BY employee_number)
)
SELECT * FROM newest
UNION ALL
SELECT *, NULL, NULL FROM single_raw ANTI JOIN newest USING (employee_number)

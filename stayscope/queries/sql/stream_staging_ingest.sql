WITH gaps AS (
    SELECT change_id, string_agg(DISTINCT name, ',' ORDER BY name) AS missing
    FROM (SELECT change_id, COLUMNS(* EXCLUDE (change_id)) IS NULL FROM employee_changes)
    UNPIVOT (is_null FOR name IN (COLUMNS(* EXCLUDE (change_id))))
    WHERE is_null AND name NOT IN ('education_field', 'standard_hours', 'employee_count', 'over18')
    GROUP BY change_id
)
SELECT DISTINCT change_id, employee_number, effective_at,
       if(missing IS NULL, 'staged', 'quarantined') AS status,
       coalesce(missing, '') AS missing_columns
FROM employee_changes LEFT JOIN gaps USING (change_id)

WITH folded AS (
    SELECT employee_number, lower(trim(COLUMNS(* EXCLUDE (employee_number))::VARCHAR, ' '))
    FROM employee_raw ANTI JOIN single_raw USING (employee_number)
    WHERE employee_number IS NOT NULL
),
records AS (SELECT * REPLACE (nullif(education_field, '') AS education_field) FROM folded),
differing AS (
    SELECT employee_number, name
    FROM records UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (employee_number))))
    GROUP BY employee_number, name
    HAVING count(DISTINCT [value]) > 1
)
SELECT employee_number, count(*) AS row_count, count(DISTINCT records) AS distinct_records,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM differing
        WHERE differing.employee_number = records.employee_number) AS differing_columns
FROM records
GROUP BY employee_number

WITH states AS (
    SELECT employee_number, effective_at, struct_pack(
        attrition := lower(trim(attrition, ' ')),
        department := lower(trim(department, ' ')),
        job_role := lower(trim(job_role, ' ')),
        job_level := job_level,
        business_travel := lower(trim(business_travel, ' ')),
        over_time := lower(trim(over_time, ' ')),
        education_field := lower(nullif(trim(education_field, ' '), ''))) AS state
    FROM timeline
),
starts AS (
    SELECT * FROM states
    QUALIFY [state] IS DISTINCT FROM
            lag([state]) OVER (PARTITION BY employee_number ORDER BY effective_at)
)
SELECT employee_number, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY employee_number ORDER BY effective_at) AS valid_to,
       state.*
FROM starts

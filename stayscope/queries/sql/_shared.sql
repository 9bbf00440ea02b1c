-- Definitions that the other statements build on.
WITH
-- Extract rows whose employee number is present and occurs once.
single_raw AS (
    SELECT * FROM employee_raw
    WHERE employee_number IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY employee_number) = 1
),
single_clean AS (
    SELECT * REPLACE (
        trim(attrition, ' ') AS attrition, trim(business_travel, ' ') AS business_travel,
        trim(department, ' ') AS department, trim(gender, ' ') AS gender,
        trim(job_role, ' ') AS job_role, trim(marital_status, ' ') AS marital_status,
        trim(over18, ' ') AS over18, trim(over_time, ' ') AS over_time,
        nullif(trim(education_field, ' '), '') AS education_field)
    FROM single_raw
),
loadable AS (
    SELECT * FROM single_clean
    WHERE COLUMNS(* EXCLUDE (education_field, standard_hours, employee_count, over18)) IS NOT NULL
),
facts AS (
    SELECT *,
           lower(rtrim(attrition, ' ')) = 'yes' AS has_left,
           lower(rtrim(attrition, ' ')) = 'no' AS is_current,
           CASE WHEN years_at_company > 10 THEN '10+ years'
                WHEN years_at_company > 5 THEN '6-10 years'
                WHEN years_at_company > 2 THEN '3-5 years'
                WHEN years_at_company > 0 THEN '1-2 years'
                ELSE '<1 year' END AS tenure_band
    FROM dw_fact
),
-- Jobs with each label in the smallest spelling that its column has.
shown_jobs AS (
    SELECT job_key, job_level,
           min(rtrim(department, ' ')) OVER (PARTITION BY lower(rtrim(department, ' ')))
               AS department,
           min(rtrim(job_role, ' ')) OVER (PARTITION BY lower(rtrim(job_role, ' ')))
               AS job_role,
           min(rtrim(over_time, ' ')) OVER (PARTITION BY lower(rtrim(over_time, ' ')))
               AS over_time
    FROM dw_job
),
job_facts AS (SELECT * FROM facts JOIN shown_jobs USING (job_key)),
star_facts AS (
    SELECT * FROM facts JOIN dw_job USING (job_key) JOIN dw_employee USING (employee_key)
),
current_staff AS (
    SELECT *,
           if(lower(rtrim(over_time, ' ')) = 'yes', 30, 0)
           + if(job_satisfaction BETWEEN 1 AND 2, 20, 0)
           + if(work_life_balance BETWEEN 1 AND 2, 20, 0)
           + if(years_at_company <= 1, 10, 0) AS four_factor,
           four_factor + if(environment_satisfaction BETWEEN 1 AND 2, 10, 0)
               AS five_factor,
           ['Low', 'Medium', 'High', 'High'][1 + five_factor // 30] AS risk_bucket
    FROM star_facts
    WHERE is_current
),
-- One row per fact and attribute, for the fourteen attributes that are scanned.
attribute_facts AS (
    SELECT attribute, lower(rtrim(value, ' ')) AS attribute_value, has_left
    FROM (
        SELECT has_left, COLUMNS([
            'department', 'job_role', 'job_level', 'business_travel', 'over_time',
            'education_field', 'marital_status', 'education', 'stock_option_level',
            'environment_satisfaction', 'job_involvement', 'job_satisfaction',
            'relationship_satisfaction', 'work_life_balance'])::VARCHAR
        FROM star_facts
    ) UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (has_left))))
),
usable_changes AS (
    SELECT DISTINCT * FROM employee_changes
    WHERE employee_number IS NOT NULL AND effective_at IS NOT NULL
),
-- The change that holds at each instant at which an employee changed.
timeline AS (
    SELECT * FROM usable_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY employee_number, effective_at)
),
record_columns AS (
    SELECT column_name, column_type,
           CASE WHEN column_type != 'VARCHAR' THEN NULL
                WHEN column_name IN ('over18', 'over_time') THEN 5
                WHEN column_name = 'gender' THEN 10
                WHEN column_name IN ('attrition', 'marital_status') THEN 20
                ELSE 50 END AS max_length
    FROM (DESCRIBE employee_raw)
),
-- The fields of every CSV line whose quoting is sound.
csv_lines AS (
    SELECT file_id, line_no,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM (
        SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS line
        FROM employee_csv
    )
    WHERE line != '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
),
csv_headers AS (
    SELECT * FROM (
        SELECT file_id, len(fields) AS width, lower(unnest(fields)) AS column_name,
               generate_subscripts(fields, 1) AS place
        FROM csv_lines WHERE line_no = 1
    ) JOIN record_columns USING (column_name)
    QUALIFY count(*) OVER (PARTITION BY file_id) = 35
        AND count(DISTINCT column_name) OVER (PARTITION BY file_id) = 35
),
csv_values AS (
    SELECT file_id, line_no, column_name, nullif(fields[place], '') AS value,
           CASE WHEN value IS NULL THEN true
                WHEN column_type = 'VARCHAR' THEN length(rtrim(value, ' ')) <= max_length
                WHEN NOT regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN false
                WHEN column_type = 'BIGINT' THEN TRY_CAST(value AS BIGINT) IS NOT NULL
                ELSE TRY_CAST(value AS INTEGER) IS NOT NULL END AS fits
    FROM csv_lines JOIN csv_headers USING (file_id)
    WHERE line_no > 1 AND len(fields) = width
),
csv_accepted AS (
    SELECT file_id, line_no, map(list(column_name), list(value)) AS record
    FROM csv_values
    GROUP BY file_id, line_no
    HAVING bool_and(fits)
),
csv_imported AS (
    SELECT file_id,
           record['employee_number']::BIGINT AS employee_number,
           record['age']::INTEGER AS age,
           record['attrition'] AS attrition,
           record['business_travel'] AS business_travel,
           record['daily_rate']::INTEGER AS daily_rate,
           record['department'] AS department,
           record['distance_from_home']::INTEGER AS distance_from_home,
           record['education']::INTEGER AS education,
           record['education_field'] AS education_field,
           record['employee_count']::INTEGER AS employee_count,
           record['environment_satisfaction']::INTEGER AS environment_satisfaction,
           record['gender'] AS gender,
           record['hourly_rate']::INTEGER AS hourly_rate,
           record['job_involvement']::INTEGER AS job_involvement,
           record['job_level']::INTEGER AS job_level,
           record['job_role'] AS job_role,
           record['job_satisfaction']::INTEGER AS job_satisfaction,
           record['marital_status'] AS marital_status,
           record['monthly_income']::INTEGER AS monthly_income,
           record['monthly_rate']::INTEGER AS monthly_rate,
           record['percent_salary_hike']::INTEGER AS percent_salary_hike,
           record['stock_option_level']::INTEGER AS stock_option_level,
           record['num_companies_worked']::INTEGER AS num_companies_worked,
           record['total_working_years']::INTEGER AS total_working_years,
           record['training_times_last_year']::INTEGER AS training_times_last_year,
           record['over18'] AS over18,
           record['over_time'] AS over_time,
           record['performance_rating']::INTEGER AS performance_rating,
           record['relationship_satisfaction']::INTEGER AS relationship_satisfaction,
           record['standard_hours']::INTEGER AS standard_hours,
           record['work_life_balance']::INTEGER AS work_life_balance,
           record['years_at_company']::INTEGER AS years_at_company,
           record['years_in_current_role']::INTEGER AS years_in_current_role,
           record['years_since_last_promotion']::INTEGER AS years_since_last_promotion,
           record['years_with_curr_manager']::INTEGER AS years_with_curr_manager
    FROM csv_accepted
)

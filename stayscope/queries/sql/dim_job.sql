SELECT DISTINCT
       min(department) OVER (PARTITION BY lower(department)) AS department,
       min(job_role) OVER (PARTITION BY lower(job_role)) AS job_role,
       job_level,
       min(business_travel) OVER (PARTITION BY lower(business_travel)) AS business_travel,
       min(over_time) OVER (PARTITION BY lower(over_time)) AS over_time,
       min(education_field) OVER (PARTITION BY lower(education_field)) AS education_field
FROM loadable

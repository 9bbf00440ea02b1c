WITH spelled AS (
    SELECT min(department) OVER (PARTITION BY lower(department)) AS department,
           min(job_role) OVER (PARTITION BY lower(job_role)) AS job_role,
           job_level,
           min(business_travel) OVER (PARTITION BY lower(business_travel)) AS business_travel,
           min(over_time) OVER (PARTITION BY lower(over_time)) AS over_time,
           min(education_field) OVER (PARTITION BY lower(education_field)) AS education_field
    FROM loadable
),
unseen AS (
    SELECT l.*, count(*) AS employees
    FROM spelled AS l ANTI JOIN dw_job AS j
      ON lower(rtrim(j.department, ' ')) = lower(l.department)
     AND lower(rtrim(j.job_role, ' ')) = lower(l.job_role)
     AND j.job_level = l.job_level
     AND lower(rtrim(j.business_travel, ' ')) = lower(l.business_travel)
     AND lower(rtrim(j.over_time, ' ')) = lower(l.over_time)
     AND lower(rtrim(j.education_field, ' '))
         IS NOT DISTINCT FROM lower(l.education_field)
    GROUP BY ALL
)
SELECT (SELECT coalesce(min(rtrim(j.department, ' ')), u.department) FROM dw_job AS j
        WHERE lower(rtrim(j.department, ' ')) = lower(u.department)) AS department,
       (SELECT coalesce(min(rtrim(j.job_role, ' ')), u.job_role) FROM dw_job AS j
        WHERE lower(rtrim(j.job_role, ' ')) = lower(u.job_role)) AS job_role,
       job_level,
       (SELECT coalesce(min(rtrim(j.business_travel, ' ')), u.business_travel) FROM dw_job AS j
        WHERE lower(rtrim(j.business_travel, ' ')) = lower(u.business_travel)) AS business_travel,
       (SELECT coalesce(min(rtrim(j.over_time, ' ')), u.over_time) FROM dw_job AS j
        WHERE lower(rtrim(j.over_time, ' ')) = lower(u.over_time)) AS over_time,
       (SELECT coalesce(min(rtrim(j.education_field, ' ')), u.education_field) FROM dw_job AS j
        WHERE lower(rtrim(j.education_field, ' ')) = lower(u.education_field)) AS education_field,
       employees
FROM unseen AS u

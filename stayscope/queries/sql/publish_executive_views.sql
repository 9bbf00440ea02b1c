SELECT 'v_executive_summary' AS view_name, 1::BIGINT AS row_count, count(*) AS employees FROM facts
UNION ALL
SELECT 'v_key_driver_tenure_band', count(DISTINCT tenure_band), count(*) FROM facts
UNION ALL
SELECT 'v_key_driver_overtime', count(DISTINCT over_time), count(*) FROM job_facts
UNION ALL
SELECT 'v_key_driver_department_role', count(*), coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM job_facts GROUP BY department, job_role) WHERE n >= 15
UNION ALL
SELECT 'v_risk_segments_current_employees', count(DISTINCT risk_bucket), count(*) FROM current_staff
UNION ALL
SELECT 'v_top_high_risk_employees', least(count(*), 25), least(count(*), 25) FROM current_staff

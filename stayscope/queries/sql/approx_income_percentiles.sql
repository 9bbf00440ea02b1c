SELECT department, has_left, count(*) AS employees FROM job_facts GROUP BY ALL

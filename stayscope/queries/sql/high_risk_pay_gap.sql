SELECT snapshot_id, employee_number, five_factor AS risk_score, monthly_income,
       count(*) OVER peer_group AS peers,
       rank() OVER (peer_group ORDER BY monthly_income) - 1 AS peers_paid_less,
       (median(monthly_income::DOUBLE) OVER peer_group)::DECIMAL(12, 2) AS peer_median,
       (monthly_income - peer_median)::DECIMAL(12, 2) AS pay_gap
FROM current_staff
WINDOW peer_group AS (PARTITION BY lower(rtrim(job_role, ' ')), job_level)
QUALIFY five_factor >= 60

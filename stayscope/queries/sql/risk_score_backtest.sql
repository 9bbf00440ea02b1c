WITH outcomes AS (
    SELECT five_factor, four_factor, lower(later.attrition) = 'yes' AS has_left
    FROM current_staff JOIN single_clean AS later USING (employee_number)
    WHERE lower(later.attrition) IN ('yes', 'no')
),
scores AS (
    SELECT rule_set, risk_score, count(*) AS employees, count(*) FILTER (has_left) AS attrition_yes
    FROM outcomes UNPIVOT (risk_score FOR rule_set IN (five_factor, four_factor))
    GROUP BY ALL
),
cuts AS (
    SELECT cut.*,
           sum(other.employees) FILTER (other.risk_score >= cut.risk_score) AS flagged,
           sum(other.attrition_yes) FILTER (other.risk_score >= cut.risk_score) AS caught,
           sum(other.attrition_yes) AS leavers
    FROM scores AS cut JOIN scores AS other USING (rule_set)
    GROUP BY ALL
)
SELECT rule_set, risk_score, employees, attrition_yes,
       (((20000 * caught + flagged) // nullif(2 * flagged, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS precision_pct,
       (((20000 * caught + leavers) // nullif(2 * leavers, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
           AS recall_pct
FROM cuts

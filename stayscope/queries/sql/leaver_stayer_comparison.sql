WITH measures AS (
    SELECT column_name FROM (DESCRIBE dw_fact) WHERE column_type = 'INTEGER'
),
cells AS (
    SELECT * FROM (
        SELECT * EXCLUDE (snapshot_id, employee_key, job_key, attrition, tenure_band, is_current)
        FROM facts WHERE has_left OR is_current
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (has_left))))
),
totals AS (
    SELECT column_name,
           count(*) FILTER (has_left) AS leavers, sum(value) FILTER (has_left) AS gone,
           count(*) FILTER (NOT has_left) AS stayers, sum(value) FILTER (NOT has_left) AS kept,
           corr(value, has_left::INTEGER) AS coefficient
    FROM measures LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT column_name, leavers, stayers,
       (((200 * gone + sign(gone) * leavers) // nullif(2 * leavers, 0))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS leaver_mean,
       (((200 * kept + sign(kept) * stayers) // nullif(2 * stayers, 0))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS stayer_mean,
       if(isfinite(coefficient), coefficient, NULL) AS correlation
FROM totals

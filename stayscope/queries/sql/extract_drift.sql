WITH cells AS (
    SELECT side, column_name, lower(trim(value, ' ')) AS value
    FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (
            SELECT 'old' AS side, * FROM star_facts
            UNION ALL BY NAME
            SELECT 'new' AS side, * FROM loadable
        )
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (side))))
),
counts AS (
    SELECT column_name, value,
           count(*) FILTER (side = 'old') AS n_old, count(*) FILTER (side = 'new') AS n_new
    FROM cells
    WHERE value != '' OR column_name != 'education_field'
    GROUP BY ALL
),
shares AS (
    SELECT *,
           n_old / nullif(sum(n_old) OVER whole, 0) - n_new / nullif(sum(n_new) OVER whole, 0) AS gap,
           sum(n_old) OVER so_far / nullif(sum(n_old) OVER whole, 0)
           - sum(n_new) OVER so_far / nullif(sum(n_new) OVER whole, 0) AS gap_so_far
    FROM counts
    WINDOW whole AS (PARTITION BY column_name),
           so_far AS (PARTITION BY column_name ORDER BY TRY_CAST(value AS BIGINT))
)
SELECT column_name,
       coalesce(sum(n_old), 0)::BIGINT AS old_rows,
       coalesce(sum(n_new), 0)::BIGINT AS new_rows,
       coalesce(sum(n_new) FILTER (n_old = 0), 0)::BIGINT AS unseen_rows,
       if(column_type = 'VARCHAR', sum(abs(gap)) / 2, max(abs(gap_so_far)))::DOUBLE AS distance
FROM record_columns LEFT JOIN shares USING (column_name)
WHERE column_name NOT IN ('employee_number', 'employee_count', 'over18')
GROUP BY column_name, column_type

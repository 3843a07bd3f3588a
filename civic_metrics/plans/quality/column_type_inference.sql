WITH cells AS (
    SELECT 'migration_plan' AS table_name, column_name, cell
    FROM migration_plan UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE seq)))
    UNION ALL
    SELECT 'code_activity', column_name, cell
    FROM code_activity
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (kind, repo, created_at, author_name, author_email))
), classes AS (
    SELECT *,
           CASE WHEN coalesce(cell, '') = '' THEN NULL
                WHEN cell IN ('True', 'False') THEN 'boolean'
                WHEN regexp_full_match(cell, '[+-]?\d{1,18}') THEN 'bigint'
                WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
                WHEN strftime(try_strptime(cell, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = cell THEN 'timestamp'
                ELSE 'string' END AS class
    FROM cells
)
SELECT table_name, column_name,
       count(classes.column_name) - count(class) AS blank_cells,
       count(*) FILTER (class = 'boolean') AS boolean_cells,
       count(*) FILTER (class = 'bigint') AS integer_cells,
       count(*) FILTER (class = 'double') AS double_cells,
       count(*) FILTER (class = 'timestamp') AS timestamp_cells,
       count(*) FILTER (class = 'string') AS text_cells,
       CASE WHEN count(DISTINCT class) = 1 THEN min(class)
            WHEN bool_and(class IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM information_schema.columns
LEFT JOIN classes USING (table_name, column_name)
WHERE table_name IN ('migration_plan', 'code_activity') AND data_type = 'VARCHAR'
GROUP BY ALL

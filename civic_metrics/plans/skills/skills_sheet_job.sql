WITH lines AS (
    SELECT page_id, generate_subscripts(grid, 1)::INTEGER AS row_no, unnest(grid) AS line
    FROM (SELECT *, json_extract(body, '$.values[*]') AS grid FROM {{valid_pages}})
    WHERE endpoint = 'skills_sheet'
)
SELECT page_id, row_no, line ->> 0 AS categoria, line ->> 1 AS tipologia,
       TRY_CAST(regexp_extract(line ->> 2, '^\d+$') AS BIGINT) AS quantita
FROM lines
WHERE quantita IS NOT NULL

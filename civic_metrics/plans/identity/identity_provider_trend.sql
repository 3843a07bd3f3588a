WITH weeks AS (
    SELECT series, week_start, provider, coalesce(sum(issued), 0)::BIGINT AS issued
    FROM {{identity_weekly_by_provider}}
    WHERE week_start IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(issued) OVER (PARTITION BY series, provider ORDER BY week_start)::BIGINT AS cumulative_issued,
       issued / nullif(sum(issued) OVER (PARTITION BY series, week_start), 0) AS week_share
FROM weeks

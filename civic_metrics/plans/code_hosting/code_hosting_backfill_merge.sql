WITH days AS (
    SELECT day,
           count(DISTINCT record_id) AS num_commits,
           count(DISTINCT author_name) AS num_contribs,
           nullif(count(DISTINCT record_id) FILTER (stored), 0) AS previous_commits,
           count(DISTINCT author_name) FILTER (stored) AS previous_contribs
    FROM (SELECT *, greatest(day, fetched_at::DATE) < DATE '2022-01-01' AS stored FROM {{dated_activity}})
    WHERE kind = 'commit'
    GROUP BY day
)
SELECT * EXCLUDE (previous_contribs),
       CASE WHEN previous_commits IS NULL THEN 'inserted'
            WHEN previous_commits = num_commits AND previous_contribs = num_contribs THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM days

WITH months AS (
    SELECT date_trunc('month', day)::DATE AS month, repo,
           count(DISTINCT record_id) FILTER (kind = 'commit') AS commits,
           count(DISTINCT author_name) FILTER (kind = 'commit') AS contributors,
           count(DISTINCT record_id) FILTER (kind = 'fork') AS forks,
           count(DISTINCT record_id) FILTER (kind = 'issue') AS pull_requests
    FROM {{dated_activity}}
    WHERE repo IS NOT NULL
    GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY commits DESC, repo)::INTEGER AS place, * EXCLUDE (month)
FROM months
WHERE commits > 0
QUALIFY place <= 10

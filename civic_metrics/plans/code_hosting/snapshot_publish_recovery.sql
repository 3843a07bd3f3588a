SELECT attempt, repo, count(*) AS commits
FROM code_activity
JOIN (VALUES (1), (2), (3)) AS attempts (attempt) ON attempt = 3 OR fetched_at < TIMESTAMP '2022-01-01'
WHERE kind = 'commit' AND repo IS NOT NULL
GROUP BY ALL

-- Repositories, forks, commits and pull requests of finished days.
SELECT *, TRY_CAST(regexp_extract(created_at, '^\d{4}-\d\d-\d\d') AS DATE) AS day
FROM code_activity
WHERE day < DATE '2022-07-01'
  AND (kind IN ('repo', 'fork', 'commit') OR kind = 'issue' AND pull_request IS NOT NULL)

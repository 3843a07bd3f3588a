-- What each run would see in full, less the days up to the latest that an earlier run saw.
WITH seen AS (
    SELECT run_day, day,
           count(*) FILTER (kind = 'repo') AS num_repos,
           count(*) FILTER (kind = 'fork') AS num_forks,
           count(DISTINCT author_name) FILTER (kind = 'commit') AS num_contribs,
           count(*) FILTER (kind = 'commit') AS num_commits,
           count(*) FILTER (kind = 'issue') AS num_pr
    FROM {{dated_activity}}
    JOIN (VALUES (DATE '2022-05-01'), (DATE '2022-06-01'), (DATE '2022-07-01')) AS runs (run_day)
        ON day < run_day AND fetched_at::DATE <= run_day
    GROUP BY ALL
)
SELECT day,
       CASE WHEN day = max(day) OVER (PARTITION BY run_day)
            THEN (SELECT count(*) FROM code_activity WHERE kind = 'member' AND fetched_at::DATE = run_day)
            ELSE 0 END AS num_members,
       * EXCLUDE (run_day, day)
FROM seen
WHERE NOT EXISTS (FROM seen AS earlier WHERE earlier.run_day < seen.run_day AND earlier.day >= seen.day)

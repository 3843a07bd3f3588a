SELECT day,
       CASE WHEN day = max(day) OVER ()
            THEN (SELECT count(*) FROM code_activity WHERE kind = 'member' AND fetched_at::DATE = DATE '2022-07-01')
            ELSE 0 END AS num_members,
       count(*) FILTER (kind = 'repo') AS num_repos,
       count(*) FILTER (kind = 'fork') AS num_forks,
       count(DISTINCT author_name) FILTER (kind = 'commit') AS num_contribs,
       count(*) FILTER (kind = 'commit') AS num_commits,
       count(*) FILTER (kind = 'issue') AS num_pr
FROM {{dated_activity}}
GROUP BY day

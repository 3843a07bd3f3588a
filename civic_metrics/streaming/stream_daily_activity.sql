SELECT day,
       count(*) FILTER (kind = 'repo') AS num_repos,
       count(*) FILTER (kind = 'fork') AS num_forks,
       count(*) FILTER (kind = 'commit') AS num_commits,
       count(*) FILTER (kind = 'issue') AS num_pr
FROM {{timely_activity}}
GROUP BY day

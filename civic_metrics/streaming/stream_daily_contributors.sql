SELECT day, count(DISTINCT author_name) AS num_contribs, count(DISTINCT repo) AS active_repos
FROM {{timely_activity}}
WHERE kind = 'commit'
GROUP BY day

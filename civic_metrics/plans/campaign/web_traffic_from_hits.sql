SELECT ts::DATE AS day,
       count(DISTINCT user_id) AS unique_visits,
       count(*) FILTER (previous IS NULL) AS new_users,
       count(*) FILTER (previous IS NULL OR ts > previous + INTERVAL 30 MINUTE) AS sessions,
       count(*) FILTER (event_type = 'view') AS page_views
FROM (
    SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS previous
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY ALL

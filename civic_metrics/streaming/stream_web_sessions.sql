WITH hits AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS hits,
       count(*) FILTER (event_type = 'view') AS page_views
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM hits)
GROUP BY user_id, visit

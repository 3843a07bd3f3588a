WITH marked AS (
    SELECT day, day = min(day) OVER author AS is_first, day = max(day) OVER author AS is_last
    FROM (SELECT DISTINCT * FROM {{contributor_days}})
    WINDOW author AS (PARTITION BY author_name)
), days AS (
    SELECT day, count(*) FILTER (is_first) AS first_seen, count(*) FILTER (is_last) AS last_seen
    FROM marked
    GROUP BY day
)
SELECT *, sum(first_seen) OVER (ORDER BY day)::BIGINT AS contributors_so_far FROM days

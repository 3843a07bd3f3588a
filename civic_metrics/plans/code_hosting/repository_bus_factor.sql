WITH authors AS (
    SELECT repo, author_name, count(DISTINCT record_id) AS own
    FROM code_activity
    WHERE kind = 'commit' AND repo IS NOT NULL AND author_name IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(own) OVER (PARTITION BY repo ORDER BY own DESC, author_name) - own AS above,
           sum(own) OVER (PARTITION BY repo) AS everything
    FROM authors
)
SELECT repo, sum(own)::BIGINT AS commits, count(*) AS contributors, max(own) / sum(own) AS top_share,
       count(*) FILTER (2 * above <= everything) AS bus_factor
FROM ranked
GROUP BY repo

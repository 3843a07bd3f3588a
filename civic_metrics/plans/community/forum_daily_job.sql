WITH users AS (
    SELECT unnest(json_extract(body, '$[*]')) AS entry FROM {{valid_pages}} WHERE endpoint = 'forum_users'
), points AS (
    SELECT endpoint, unnest(json_extract(body, '$.report.data[*]')) AS entry
    FROM {{valid_pages}}
    WHERE endpoint IN ('forum_pageviews', 'forum_topics')
), facts (written, metric, amount) AS (
    SELECT entry ->> 'created_at', 'registered', 1 FROM users
    UNION ALL SELECT entry ->> 'last_seen_at', 'active', 1 FROM users
    UNION ALL SELECT entry ->> 'x', endpoint, (entry ->> 'y')::BIGINT FROM points
    UNION ALL SELECT day::VARCHAR, unnest(['posts', 'likes', 'reads']), unnest([1, likes, reads])
              FROM {{forum_post_records}}
)
SELECT TRY_CAST(regexp_extract(written, '^\d{4}-\d\d-\d\d') AS DATE) AS day,
       coalesce(sum(amount) FILTER (metric = 'registered'), 0)::BIGINT AS num_registered_users,
       coalesce(sum(amount) FILTER (metric = 'active'), 0)::BIGINT AS num_active_users,
       coalesce(sum(amount) FILTER (metric = 'forum_pageviews'), 0)::BIGINT AS num_pageviews,
       coalesce(sum(amount) FILTER (metric = 'forum_topics'), 0)::BIGINT AS num_topics,
       coalesce(sum(amount) FILTER (metric = 'posts'), 0)::BIGINT AS num_posts,
       coalesce(sum(amount) FILTER (metric = 'likes'), 0)::BIGINT AS num_likes,
       coalesce(sum(amount) FILTER (metric = 'reads'), 0)::BIGINT AS num_reads
FROM facts
WHERE day IS NOT NULL
GROUP BY ALL

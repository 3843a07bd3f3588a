WITH lists AS (
    SELECT page_id, endpoint, body,
           json_extract(body, CASE
               WHEN endpoint = 'forum_users' THEN '$'
               WHEN endpoint = 'forum_posts' THEN '$.latest_posts'
               WHEN endpoint IN ('forum_pageviews', 'forum_topics') THEN '$.report.data'
               WHEN endpoint IN ('chat_members', 'chat_channels', 'chat_messages') THEN '$.' || endpoint[6:]
               WHEN endpoint IN ('traffic_totals', 'traffic_countries') THEN '$.rows'
               WHEN endpoint = 'skills_sheet' THEN '$.values'
           END) AS list
    FROM {{valid_pages}}
)
SELECT page_id, endpoint,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN json_array_length(list) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(json_array_length(list), 0)::BIGINT AS records
FROM lists

WITH records AS (
    SELECT page_id, unnest(posts) AS post, generate_subscripts(posts, 1) AS position
    FROM (SELECT *, json_extract(body, '$.latest_posts[*]') AS posts FROM {{valid_pages}})
    WHERE endpoint = 'forum_posts'
)
SELECT (post ->> 'id')::BIGINT AS post_id, page_id, position,
       (post ->> 'user_id')::BIGINT AS user_id,
       TRY_CAST(regexp_extract(post ->> 'created_at', '^\d{4}-\d\d-\d\d') AS DATE) AS day,
       coalesce((post ->> 'reads')::BIGINT, 0) AS reads,
       coalesce(list_sum([
           coalesce((entry ->> 'count')::BIGINT, 1)
           FOR entry IN json_extract(post, '$.actions_summary[*]') IF (entry ->> 'id') = '2'
       ]), 0)::BIGINT AS likes
FROM records

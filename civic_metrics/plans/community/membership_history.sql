WITH entries (platform, day, id) AS (
    SELECT 'code', fetched_at::DATE, record_id::VARCHAR FROM code_activity WHERE kind = 'member'
    UNION ALL
    SELECT 'chat', fetched_at::DATE, unnest(json_extract(body, '$.members[*]')) ->> 'id'
    FROM {{valid_pages}}
    WHERE endpoint = 'chat_members'
), listings AS (
    SELECT platform, day, count(*) AS listed, list_distinct(list(id)) AS ids FROM entries GROUP BY ALL
), compared AS (
    SELECT *, lag(ids) OVER (PARTITION BY platform ORDER BY day) AS previous FROM listings
)
SELECT platform, day, listed, len(ids) AS members,
       CASE WHEN previous IS NOT NULL THEN len(ids) - len(list_intersect(ids, previous)) END AS joined,
       len(previous) - len(list_intersect(ids, previous)) AS departed
FROM compared

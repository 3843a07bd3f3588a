WITH dated AS (
    FROM {{catalogue_entries}} WHERE is_latest AND day IS NOT NULL
), publishers AS (
    SELECT min(day) AS day FROM dated WHERE publisher IS NOT NULL GROUP BY publisher
), reusers AS (
    SELECT min(day) AS day FROM dated, unnest(used_by) AS users (name) WHERE name IS NOT NULL GROUP BY lower(name)
), days AS (
    SELECT day, count(*) AS new_softwares,
           (SELECT count(*) FROM publishers WHERE publishers.day = dated.day) AS new_publishers,
           (SELECT count(*) FROM reusers WHERE reusers.day = dated.day) AS new_reusers
    FROM dated
    GROUP BY day
)
SELECT *,
       sum(new_softwares) OVER so_far::BIGINT AS total_softwares,
       sum(new_publishers) OVER so_far::BIGINT AS total_publishers,
       sum(new_reusers) OVER so_far::BIGINT AS total_reusers
FROM days
WINDOW so_far AS (ORDER BY day)

SELECT category, audience, count(*) AS softwares, count(*) FILTER (is_reused) AS reused,
       count(DISTINCT publisher) AS publishers, avg(vitality) AS vitality
FROM (
    SELECT DISTINCT slug, category, audience, is_reused, publisher, vitality
    FROM {{catalogue_entries}}, unnest(categories) AS c (category), unnest(audiences) AS a (audience)
    WHERE is_latest AND category IS NOT NULL AND audience IS NOT NULL
)
GROUP BY ALL

WITH dated AS (
    FROM {{catalogue_entries}} WHERE day IS NOT NULL
), publishers AS (
    SELECT arg_min(day, seq) AS day FROM dated WHERE publisher IS NOT NULL GROUP BY publisher
), reusers AS (
    SELECT arg_min(day, seq) AS day
    FROM dated, unnest(used_by) AS users (name)
    WHERE name IS NOT NULL
    GROUP BY lower(name)
)
SELECT day,
       (SELECT count(*) FROM publishers WHERE publishers.day = dated.day) AS num_pas,
       count(*) AS num_softwares,
       count(publisher) AS num_softwares_reuse,
       count(*) FILTER (is_reused) AS num_softwares_reusing,
       avg(vitality) AS vitality,
       (SELECT count(*) FROM reusers WHERE reusers.day = dated.day) AS num_pas_reusing
FROM dated
GROUP BY day

WITH areas AS (
    SELECT CASE grouping(r, p) WHEN 0 THEN 'province' WHEN 1 THEN 'region' ELSE 'nation' END AS level,
           coalesce(r, '') AS regione,
           coalesce(p, '') AS provincia,
           count(*) AS comuni,
           count(*) FILTER (stato_comune = 'Installato') AS comuni_installati,
           coalesce(sum(popolazione), 0)::BIGINT AS popolazione,
           coalesce(sum(popolazione) FILTER (stato_comune = 'Installato'), 0)::BIGINT AS raggiunta,
           coalesce(sum(carte_emesse), 0)::BIGINT AS carte
    FROM (SELECT *, coalesce(regione, '') AS r, coalesce(provincia, '') AS p FROM card_rollout)
    GROUP BY ROLLUP (r, p)
)
SELECT *,
       raggiunta * 100 / nullif(popolazione, 0) AS pct_raggiunta,
       carte * 100 / nullif(popolazione, 0) AS pct_carte
FROM areas

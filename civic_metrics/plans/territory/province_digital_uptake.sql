WITH municipalities AS (
    SELECT *, (SELECT sum(id_rilasciate) FROM issuance_details WHERE comune = codice_istat) AS sampled
    FROM card_rollout
    WHERE codice_istat IS NOT NULL AND provincia IS NOT NULL
    WINDOW most_cards AS (PARTITION BY codice_istat ORDER BY carte_emesse DESC, popolazione DESC, provincia DESC)
    QUALIFY row_number() OVER most_cards = 1
), provinces AS (
    SELECT provincia, coalesce(sum(popolazione), 0)::BIGINT AS popolazione, coalesce(sum(carte_emesse), 0) AS cards,
           coalesce(sum(sampled), 0)::DOUBLE * (SELECT total_issued FROM {{identity_growth}})
               / (SELECT nullif(sum(id_rilasciate), 0) FROM issuance_details) AS identities
    FROM municipalities
    GROUP BY provincia
)
SELECT provincia, popolazione, identities, identities * 100 / nullif(popolazione, 0) AS identities_per_100,
       cards * 100 / nullif(popolazione, 0) AS cards_per_100
FROM provinces

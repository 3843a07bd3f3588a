WITH regions AS (
    SELECT regione,
           coalesce(sum(popolazione), 0)::BIGINT AS popolazione,
           coalesce(sum(popolazione) FILTER (stato_comune = 'Installato'), 0)::BIGINT AS raggiunta,
           coalesce(sum(carte_emesse), 0)::BIGINT AS carte
    FROM card_rollout
    WHERE regione IN (SELECT regione FROM card_rollout WHERE stato_comune = 'Installato')
    GROUP BY regione
)
SELECT *,
       round_even(raggiunta / nullif(popolazione, 0) * 100 * 100, 0) / 100 AS pct_raggiunta,
       round_even((100 - pct_raggiunta) * 100, 0) / 100 AS pct_non_raggiunta,
       round_even(carte / nullif(popolazione, 0) * 100 * 100, 0) / 100 AS pct_carte,
       100 - pct_carte AS pct_no_carte,
       round_even(carte / nullif(raggiunta, 0) * 100 * 100, 0) / 100 AS pct_carte_raggiunta,
       100 - pct_carte_raggiunta AS pct_no_carte_raggiunta
FROM regions

WITH identities AS (
    SELECT comune AS codice_istat, sum(id_richieste) AS identities_requested, sum(id_rilasciate) AS identities_issued,
           count(DISTINCT uid) AS providers
    FROM issuance_details
    GROUP BY ALL
), cards AS (
    SELECT codice_istat, sum(popolazione) AS popolazione, sum(carte_emesse) AS carte_emesse
    FROM card_rollout
    GROUP BY ALL
), plans AS (
    SELECT codice_istat, count(*) AS plan_rows FROM migration_plan GROUP BY ALL
)
SELECT codice_istat, coalesce(COLUMNS(* EXCLUDE codice_istat), 0)::BIGINT
FROM (FROM identities FULL JOIN cards USING (codice_istat) FULL JOIN plans USING (codice_istat))
WHERE codice_istat <> ''

WITH dates (regione, deadline, installed, first_card) AS (
    SELECT regione,
           try_strptime(
               regexp_extract(COLUMNS('prevista_al|prima_installazione|prima_emissione'), '^\d\d?/\d\d?/\d{4}$'),
               '%d/%m/%Y'
           )::DATE
    FROM card_rollout
    WHERE regione IS NOT NULL
)
SELECT regione,
       count(deadline) AS scheduled,
       count(*) FILTER (installed <= deadline) AS on_time,
       count(*) FILTER (installed > deadline) AS late,
       count(*) FILTER (installed IS NULL AND deadline < DATE '2022-07-01') AS overdue,
       avg(installed - deadline) FILTER (installed > deadline) AS mean_days_late,
       median((first_card - installed)::DOUBLE) AS median_days_to_first_card
FROM dates
GROUP BY regione

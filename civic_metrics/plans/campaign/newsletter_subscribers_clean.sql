WITH split AS (
    SELECT *, nullif(regexp_extract(address, '\.([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$', 1), '') AS uuid,
           CASE WHEN uuid IS NULL THEN address ELSE left(address, -37) END AS mailbox
    FROM subscribers
    WHERE subscribed
)
SELECT mailbox AS address, uuid, seq, vars.timestamp AS vars_timestamp, vars.ente_select AS vars_ente_select,
       vars.representative AS vars_representative, replace(vars.message, chr(10), '') AS vars_message,
       count(*) OVER person AS signups
FROM split
WINDOW person AS (PARTITION BY mailbox)
QUALIFY seq = min(seq) OVER person

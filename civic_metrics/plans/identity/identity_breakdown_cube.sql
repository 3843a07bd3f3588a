WITH named AS (
    SELECT coalesce(COLUMNS(['uid', 'fascia_eta', 'sesso', 'modalita_rilascio'])::VARCHAR, 'missing'), id_rilasciate
    FROM issuance_details
), cells AS (
    SELECT uid, fascia_eta, sesso, modalita_rilascio, coalesce(sum(id_rilasciate), 0)::BIGINT AS sample_issued
    FROM named
    GROUP BY CUBE (uid, fascia_eta, sesso, modalita_rilascio)
    HAVING count(*) > 0
)
SELECT coalesce(COLUMNS(* EXCLUDE sample_issued), 'all'), sample_issued,
       sample_issued::DOUBLE * (SELECT total_issued FROM {{identity_growth}})
           / (SELECT nullif(sum(id_rilasciate), 0) FROM issuance_details) AS totale
FROM cells

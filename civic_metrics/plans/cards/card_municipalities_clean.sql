SELECT codice_istat, regione, provincia, popolazione, stato_comune,
       try_strptime(
           regexp_extract(coalesce(nullif(COLUMNS('^(installazione|data)_'), ''), '1/1/1900'), '^\d\d?/\d\d?/\d{4}$'),
           '%d/%m/%Y'
       )::DATE,
       coalesce(COLUMNS('^(minuti|carte|smart|cittadini|percentuale)_'), 0)
FROM card_rollout

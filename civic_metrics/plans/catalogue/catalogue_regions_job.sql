SELECT regione, count(DISTINCT publisher) AS num_pas, count(publisher) AS num_softwares
FROM unnest([
    'Abruzzo', 'Basilicata', 'Calabria', 'Campania', 'Emilia-Romagna', 'Friuli-Venezia Giulia', 'Lazio', 'Liguria',
    'Lombardia', 'Marche', 'Molise', 'Piemonte', 'Puglia', 'Sardegna', 'Sicilia', 'Toscana',
    'Trentino-Alto Adige/Südtirol', 'Umbria', 'Valle d''Aosta/Vallée d''Aoste', 'Veneto'
]) AS regions (regione)
LEFT JOIN {{admin_registry_load}} USING (regione)
LEFT JOIN {{catalogue_entries}} ON publisher = cod_amm
GROUP BY regione

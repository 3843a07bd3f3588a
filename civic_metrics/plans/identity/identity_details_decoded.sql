SELECT details.*, calendar.week_start,
       ['18-24', '24-34', '35-44', '45-54', '55-64', '65-74', '>75', 'Sconosciuta', '18-24'][greatest(fascia_eta, 0)]
           AS fascia_eta_desc,
       ['Maschile', 'Femminile', 'Non dichiarato'][greatest(sesso, 0)] AS sesso_desc,
       ['Online cie', 'Online webcam', 'Offline'][greatest(modalita_rilascio, 0)] AS modalita_rilascio_desc
FROM issuance_details AS details
LEFT JOIN {{week_calendar}} AS calendar
    ON calendar.year = TRY_CAST(regexp_extract(num_settimana, '^(\d{4})_(\d\d?)$', 1) AS INTEGER)
   AND calendar.week = TRY_CAST(regexp_extract(num_settimana, '^(\d{4})_(\d\d?)$', 2) AS INTEGER)

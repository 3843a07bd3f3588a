SELECT TRY_CAST(regexp_extract(coalesce(vars_timestamp, '2021-11-15'), '^\d{4}-\d\d-\d\d') AS DATE) AS day,
       count(*) AS total_subscriber,
       count(*) FILTER (vars_ente_select = 'dipendente-administration') AS group_by_pa_employee,
       count(*) FILTER (vars_ente_select = 'dirigente-administration') AS group_by_pa_executive,
       count(*) FILTER (vars_ente_select = 'dirigente-it-administration') AS group_by_pa_it_executive,
       count(*) FILTER (vars_ente_select = 'other') AS group_by_pa_other,
       count(*) FILTER (vars_representative = 'public-administration') AS group_by_representative_pa,
       count(*) FILTER (vars_representative = 'fornitore-it') AS group_by_representative_supplier,
       count(*) FILTER (vars_representative = 'other') AS group_by_representative_other
FROM {{newsletter_subscribers_clean}}
WHERE day IS NOT NULL
GROUP BY ALL

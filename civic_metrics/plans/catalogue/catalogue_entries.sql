-- The catalogue's rows with the values derived from each.
SELECT seq, slug,
       seq = max(seq) OVER (PARTITION BY slug) AS is_latest,
       TRY_CAST(regexp_extract(publiccode.release_date, '^\d{4}-\d\d-\d\d') AS DATE) AS day,
       lower(publiccode.it.riuso.codice_ipa) AS publisher,
       publiccode.used_by AS used_by,
       coalesce(len(publiccode.used_by) > 0, false) AS is_reused,
       publiccode.categories AS categories,
       publiccode.intended_audience.scope AS audiences,
       coalesce(list_avg(vitality_data_chart), 0) AS vitality
FROM software_catalogue

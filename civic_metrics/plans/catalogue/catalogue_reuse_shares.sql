SELECT count(*) AS software_total, count(publisher) AS num_reuse, count(*) FILTER (is_reused) AS num_reusing,
       num_reuse / nullif(software_total, 0) AS num_reuse_percent,
       num_reusing / nullif(software_total, 0) AS num_reusing_percent
FROM {{catalogue_entries}}
WHERE day IS NOT NULL

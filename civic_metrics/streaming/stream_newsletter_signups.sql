SELECT TRY_CAST(regexp_extract(coalesce(vars_timestamp, '2021-11-15'), '^\d{4}-\d\d-\d\d') AS DATE) AS day,
       if(vars_representative IN ('public-administration', 'fornitore-it', 'other'), vars_representative, 'unlisted')
           AS audience,
       count(*) AS signups
FROM {{newsletter_subscribers_clean}}
WHERE day IS NOT NULL
GROUP BY ALL

WITH official_side AS (
    SELECT year, week, provider[5:]::INTEGER AS provider, coalesce(sum(issued), 0)::BIGINT AS official
    FROM {{identity_weekly_by_provider}}
    WHERE series = 'overall'
    GROUP BY ALL
), sample_side AS (
    SELECT TRY_CAST(num_settimana[:4] AS INTEGER) AS year, TRY_CAST(num_settimana[6:] AS INTEGER) AS week,
           uid AS provider, coalesce(sum(id_rilasciate), 0)::BIGINT AS sampled
    FROM issuance_details
    WHERE regexp_full_match(num_settimana, '\d{4}_\d\d?')
    GROUP BY ALL
)
SELECT year, week, provider, official, sampled, sampled / nullif(official, 0) AS coverage,
       CASE WHEN official IS NULL THEN 'no_official'
            WHEN sampled IS NULL THEN 'no_sample'
            WHEN sampled > official THEN 'sample_exceeds'
            ELSE 'ok' END AS status
FROM official_side FULL JOIN sample_side USING (year, week, provider)
WHERE year IS NOT NULL AND week BETWEEN 0 AND 53 AND provider BETWEEN 1 AND 9

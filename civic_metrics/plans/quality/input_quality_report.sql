WITH verdicts (rule, broken) AS (
    SELECT 'total_mismatch', coalesce(total, 0) <> coalesce(list_sum([*COLUMNS('idp_')]), 0) FROM issuance_weekly
    UNION ALL
    SELECT 'bad_week', regexp_full_match(num_settimana, '\d{4}_([0-4]?\d|5[0-3])') IS NOT TRUE FROM issuance_details
    UNION ALL
    SELECT 'unknown_code',
           (fascia_eta BETWEEN 1 AND 9 AND sesso BETWEEN 1 AND 3 AND modalita_rilascio BETWEEN 1 AND 3) IS NOT TRUE
    FROM issuance_details
    UNION ALL
    SELECT 'no_region', coalesce(regione, '') = '' FROM card_rollout
    UNION ALL
    SELECT 'bad_date',
           len(list_filter(
               dates, lambda d: d <> '' AND try_strptime(regexp_extract(d, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y') IS NULL
           )) > 0
    FROM (SELECT [*COLUMNS('^(installazione|data)_')] AS dates FROM card_rollout)
    UNION ALL
    SELECT 'no_uuid', NOT regexp_matches(address, '\.[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$') FROM subscribers
    UNION ALL
    SELECT 'bad_release_date', day IS NULL FROM {{catalogue_entries}}
    UNION ALL
    SELECT 'empty_vitality', len(vitality_data_chart) = 0 FROM software_catalogue
)
SELECT rules.rule, count(verdicts.rule) AS checked, count(*) FILTER (broken) AS failed
FROM unnest([
    'total_mismatch', 'bad_week', 'unknown_code', 'no_region',
    'bad_date', 'no_uuid', 'bad_release_date', 'empty_vitality'
]) AS rules (rule)
LEFT JOIN verdicts ON verdicts.rule = rules.rule
GROUP BY ALL

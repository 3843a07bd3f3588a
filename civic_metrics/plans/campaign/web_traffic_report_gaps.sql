WITH due AS (
    SELECT site, endpoint,
           unnest(range(
               if(site LIKE 'campaign%', DATE '2021-11-15', DATE '2017-01-01'), DATE '2022-07-01', INTERVAL 1 DAY
           ))::DATE AS day
    FROM (SELECT DISTINCT parent AS site FROM api_pages WHERE endpoint LIKE 'traffic%' AND parent IS NOT NULL),
         unnest(['traffic_totals', 'traffic_countries']) AS reports (endpoint)
), missing AS (
    FROM due
    EXCEPT
    SELECT parent, endpoint, TRY_CAST(regexp_extract(body ->> 'day', '^\d{4}-\d\d-\d\d$') AS DATE) FROM {{valid_pages}}
)
SELECT site, endpoint, min(day) AS first_missing, max(day) AS last_missing, count(*)::INTEGER AS days
FROM (SELECT *, day - row_number() OVER (PARTITION BY site, endpoint ORDER BY day)::INTEGER AS span FROM missing)
GROUP BY site, endpoint, span

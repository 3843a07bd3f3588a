WITH reports AS (
    SELECT endpoint, parent AS site, page_id,
           TRY_CAST(regexp_extract(body ->> 'day', '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
           json_extract(body, '$.rows[*]') AS lines
    FROM {{valid_pages}}
    WHERE endpoint IN ('traffic_totals', 'traffic_countries') AND parent IS NOT NULL
), latest AS (
    FROM reports
    WHERE day BETWEEN if(site LIKE 'campaign%', DATE '2021-11-15', DATE '2017-01-01') AND DATE '2022-06-30'
    QUALIFY page_id = max(page_id) OVER (PARTITION BY endpoint, site, day)
), totals AS (
    SELECT site, day,
           json_extract_string(lines[-1], '$[*]') AS texts,
           [TRY_CAST(regexp_extract(cell, '^\d{1,18}$') AS BIGINT) FOR cell IN texts] AS cells
    FROM latest
    WHERE endpoint = 'traffic_totals'
), countries AS (
    SELECT site, day, nullif(sum(users), 0) AS everyone, coalesce(sum(users) FILTER (country = 'Italy'), 0) AS home
    FROM (
        SELECT site, day, line ->> 0 AS country, TRY_CAST(regexp_extract(line ->> 1, '^\d{1,18}$') AS BIGINT) AS users
        FROM latest, unnest(lines) AS report (line)
        WHERE endpoint = 'traffic_countries' AND json_array_length(line) = 2
    )
    GROUP BY ALL
)
SELECT site, day,
       coalesce(cells[1], 0) AS unique_visits, coalesce(cells[2], 0) AS new_users,
       coalesce(cells[3], 0) AS sessions, coalesce(cells[4], 0) AS page_views,
       coalesce(printf('%.2f', (everyone - home) / everyone * 100)::DOUBLE, 0) AS ext_visits,
       coalesce(printf('%.2f', home / everyone * 100)::DOUBLE, 0) AS local_visits
FROM (SELECT DISTINCT site, day FROM latest)
LEFT JOIN totals USING (site, day)
LEFT JOIN countries USING (site, day)

SELECT seq, series, unnest(list_transform(range(1, 10), lambda n: 'idp_' || n)) AS provider, year, week,
       unnest([idp_1, idp_2, idp_3, idp_4, idp_5, idp_6, idp_7, idp_8, idp_9]) AS issued, week_start
FROM issuance_weekly LEFT JOIN {{week_calendar}} USING (year, week)

WITH dated AS (
    SELECT *, try_strptime(regexp_extract(ultima_data_subentro, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS deadline
    FROM migration_plan
    WHERE codice_istat <> ''
), municipalities AS (
    SELECT arg_max(coalesce(fornitore, ''), seq) AS fornitore, arg_max(deadline, seq) - arg_min(deadline, seq) AS shift
    FROM dated
    GROUP BY codice_istat
)
SELECT fornitore, count(shift) AS comuni_planned, count(*) FILTER (shift > 0) AS postponed,
       count(*) FILTER (shift < 0) AS brought_forward, avg(shift) FILTER (shift > 0) AS mean_days_postponed
FROM municipalities
GROUP BY fornitore

SELECT lower(fields[1]) AS cod_amm, fields[2] AS des_amm, fields[3] AS comune, fields[4] AS provincia,
       fields[5] AS regione, fields[6] AS tipologia, seq AS last_seq, count(*) OVER code AS versions
FROM (SELECT seq, string_split(regexp_replace(raw_line, '^\x{feff}', ''), chr(9)) AS fields FROM admin_registry)
WHERE lower(fields[1]) NOT IN ('', 'cod_amm')
WINDOW code AS (PARTITION BY lower(fields[1]))
QUALIFY seq = max(seq) OVER code

-- The Monday of every valid year and week.
SELECT year::INTEGER AS year, week::INTEGER AS week,
       (new_year + if(week = 0, 1 - isodow(new_year), (8 - isodow(new_year)) % 7 + 7 * (week - 1))::INTEGER)
           AS week_start
FROM (SELECT year, make_date(year, 1, 1) AS new_year, unnest(range(54)) AS week FROM range(1900, 3000) AS years (year))

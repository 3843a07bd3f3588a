SELECT from_region, to_region, count(*) AS reuses, count(DISTINCT slug) AS softwares, count(DISTINCT reuser) AS users
FROM {{software_users}}
GROUP BY ALL

-- Each software with each other administration that uses it.
WITH administrations AS (
    SELECT cod_amm, lower(des_amm) AS name, coalesce(regione, '') AS regione FROM {{admin_registry_load}}
), users AS (
    FROM administrations WHERE name <> '' QUALIFY cod_amm = min(cod_amm) OVER (PARTITION BY name)
), mentions AS (
    SELECT slug, publisher, lower(unnest(used_by)) AS name FROM {{catalogue_entries}} WHERE is_latest
)
SELECT DISTINCT slug, publisher, owners.regione AS from_region, users.cod_amm AS reuser, users.regione AS to_region
FROM mentions
JOIN users ON users.name = mentions.name
JOIN administrations AS owners ON owners.cod_amm = publisher
WHERE users.cod_amm <> publisher

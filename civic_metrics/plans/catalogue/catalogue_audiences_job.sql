SELECT numbered AS slug, label AS software_audiences
FROM (
    SELECT seq, slug || '_' || generate_subscripts(audiences, 1) AS numbered, unnest(audiences) AS label
    FROM {{catalogue_entries}}
)
QUALIFY seq = max(seq) OVER (PARTITION BY numbered)

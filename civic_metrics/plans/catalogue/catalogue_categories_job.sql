SELECT numbered AS slug, label AS software_categories
FROM (
    SELECT seq, slug || '_' || generate_subscripts(categories, 1) AS numbered, unnest(categories) AS label
    FROM {{catalogue_entries}}
)
QUALIFY seq = max(seq) OVER (PARTITION BY numbered)

SELECT * EXCLUDE (position)
FROM {{forum_post_records}}
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY page_id DESC, position DESC) = 1

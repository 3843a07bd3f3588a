-- Every page, with a null body unless it is valid JSON.
SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END::JSON AS body) FROM api_pages

SELECT entity, id_key, row_number() OVER (PARTITION BY entity ORDER BY id_key) - 1 AS num
FROM (SELECT 'user' AS entity, user_id AS id_key FROM reviews UNION SELECT 'product', parent_asin FROM reviews)
WHERE id_key <> ''

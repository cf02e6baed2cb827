WITH entries AS (
    SELECT 'user' AS entity, nullif(user_id, '') AS id_key, num FROM users
    UNION ALL SELECT 'product', nullif(parent_asin, ''), num FROM products
)
SELECT entity, max(num) AS max_num, count(num) AS row_count, count(num) - count(id_key) AS missing_keys,
       count(DISTINCT id_key) AS distinct_keys, count(DISTINCT id_key) FILTER (uses > 1) AS repeated_keys,
       coalesce(bool_and(num BETWEEN -2147483648 AND 2147483647), true) AS fits_32_bits
FROM (VALUES ('user'), ('product')) entities(entity)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY entity, id_key) AS uses FROM entries) USING (entity)
GROUP BY entity

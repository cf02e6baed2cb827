WITH unknown AS (
    (SELECT parent_asin FROM reviews UNION SELECT parent_asin FROM meta) EXCEPT SELECT parent_asin FROM products
)
SELECT num, parent_asin, false AS is_new FROM products
UNION ALL
SELECT (SELECT coalesce(max(num), -1) FROM products) + row_number() OVER (ORDER BY parent_asin), parent_asin, true
FROM unknown WHERE parent_asin <> ''

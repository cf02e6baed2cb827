WITH RECURSIVE pages AS (
    SELECT parent_asin FROM products WHERE parent_asin <> '' INTERSECT SELECT parent_asin FROM meta
), links AS ${similar_products_feed}, reached(parent_asin, depth) USING KEY (parent_asin) AS (
    SELECT parent_asin, 1 FROM pages SEMI JOIN ${refresh_top_products} USING (parent_asin)
    UNION ALL
    SELECT DISTINCT l.parent_asin, r.depth + 1
    FROM reached r JOIN links l ON l.page_asin = r.parent_asin
    WHERE l.parent_asin NOT IN (SELECT parent_asin FROM recurring.reached)
)
SELECT parent_asin, depth FROM pages LEFT JOIN reached USING (parent_asin)

WITH entries AS (
    SELECT DISTINCT 'user' AS list_kind, num_id AS owner_id, slot, num_product FROM served_recommendations
    UNION ALL
    SELECT 'product', product1, generate_subscripts(recommendations, 1)::INT, unnest(recommendations)
    FROM served_neighbours
)
SELECT e.*,
       CASE WHEN num_product IS NULL THEN 'null_id'
            WHEN p.num IS NULL THEN 'unknown_id'
            WHEN coalesce(p.parent_asin, '') = '' THEN 'missing_key'
            WHEN d.meta_id IS NULL THEN 'no_document'
            WHEN list_kind = 'product' AND owner_id = num_product THEN 'self'
            WHEN slot > min(slot) OVER (PARTITION BY list_kind, owner_id, num_product) THEN 'repeat' END AS problem
FROM entries e
LEFT JOIN products p ON p.num = e.num_product
LEFT JOIN ${catalog_documents} d ON d.parent_asin = p.parent_asin
QUALIFY problem IS NOT NULL

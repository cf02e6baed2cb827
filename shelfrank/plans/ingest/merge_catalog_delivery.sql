WITH delivered AS (
    SELECT * FROM ${load_catalog} QUALIFY line_id = max(line_id) OVER (PARTITION BY parent_asin)
)
SELECT parent_asin,
       CASE WHEN parent_asin IN (SELECT parent_asin FROM meta) THEN 'replaced' ELSE 'inserted' END AS action,
       title, average_rating, rating_number, categories
FROM delivered
UNION ALL
SELECT parent_asin, 'kept', title, average_rating, rating_number, categories
FROM ${catalog_documents} ANTI JOIN delivered USING (parent_asin)

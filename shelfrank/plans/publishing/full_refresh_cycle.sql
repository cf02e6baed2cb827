WITH sizes AS (
    SELECT count(*) AS triples, count(DISTINCT num_id) AS u, count(DISTINCT num_product) AS p FROM ${rating_triples}
)
SELECT 'user_factors' AS table_name, u AS entry_count FROM sizes
UNION ALL SELECT 'item_factors', p FROM sizes
UNION ALL SELECT 'predictions', triples FROM sizes
UNION ALL SELECT 'user_recommendations', u * least(10, p) FROM sizes
UNION ALL SELECT 'updated_user_recommendations', u * least(10, p) FROM sizes
UNION ALL SELECT 'product_recommendations', p * least(10, p - 1) FROM sizes
UNION ALL SELECT 'top_products', least(10, count(*)) FROM meta WHERE rating_number >= 50

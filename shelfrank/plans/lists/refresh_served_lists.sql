SELECT 'user' AS list_kind, num_id AS owner_id, rank AS slot, num_product FROM ${recommend_from_saved_model}
UNION ALL
SELECT 'product', product1, rank, product2 FROM ${refresh_similar_products}

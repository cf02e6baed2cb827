SELECT DISTINCT s.num_id, s.slot, s.num_product, d.parent_asin, d.title, d.average_rating,
       d.images[1].large AS image_url
FROM served_recommendations s
JOIN products p ON p.num = s.num_product
JOIN ${catalog_documents} d ON d.parent_asin = p.parent_asin

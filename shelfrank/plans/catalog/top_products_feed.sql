SELECT t.rank, d.parent_asin, d.title, d.average_rating, d.rating_number, d.images[1].large AS image_url
FROM ${refresh_top_products} t
JOIN ${catalog_documents} d ON d.parent_asin = t.parent_asin

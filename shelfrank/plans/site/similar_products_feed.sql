SELECT e.page_asin, e.slot, d.parent_asin, d.title, d.average_rating, d.images[1].large AS image_url
FROM ${page_entries} e
JOIN products p ON p.num = e.num_product
JOIN ${catalog_documents} d ON d.parent_asin = p.parent_asin
WHERE e.page_asin IN (SELECT parent_asin FROM meta)

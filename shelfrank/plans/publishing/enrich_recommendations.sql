SELECT num_product,
       row_number() OVER (PARTITION BY num_product
                          ORDER BY if(isnan(rating), NULL, rating) DESC NULLS LAST, num_id, slot)::INT AS position,
       num_id, slot, rating, p.parent_asin, title, average_rating, rating_number,
       CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN price::DOUBLE END AS price,
       categories
FROM (SELECT DISTINCT * FROM served_recommendations WHERE num_product IS NOT NULL)
LEFT JOIN products p ON p.num = num_product
LEFT JOIN ${catalog_documents} d ON d.parent_asin = p.parent_asin

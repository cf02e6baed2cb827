SELECT parent_asin, title, average_rating, rating_number, images[1].large AS image_url,
       CASE WHEN categories IS NOT NULL THEN coalesce(array_to_string(categories, ', '), '') END AS category_path,
       details['Item Weight'] AS item_weight,
       details['Product Dimensions'] AS dimensions,
       details['Date First Available'] AS first_available,
       nullif(details['color'], '') AS color,
       CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+(\.[0-9]+)? *') AND try_cast(price AS DOUBLE) = 0
            THEN NULL ELSE nullif(price, '') END AS price
FROM ${catalog_documents}

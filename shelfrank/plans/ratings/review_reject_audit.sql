SELECT * FROM (
    SELECT review_id, user_id, parent_asin,
           CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user'
                WHEN coalesce(parent_asin, '') = '' THEN 'missing_product'
                WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
                WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) THEN 'unknown_user'
                WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.parent_asin = r.parent_asin)
                THEN 'unknown_product' END AS reason
    FROM reviews r
) WHERE reason IS NOT NULL

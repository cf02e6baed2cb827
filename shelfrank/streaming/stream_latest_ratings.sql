SELECT user_id, parent_asin, review_id, rating, reviewed_at,
       count(*) OVER (PARTITION BY user_id, parent_asin) AS review_count
FROM reviews
WHERE rating BETWEEN 1 AND 5 AND user_id <> '' AND parent_asin <> ''
QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1

-- The rating triples with the times of their reviews.
SELECT r.review_id, u.num AS num_id, p.num AS num_product, r.rating, r.reviewed_at, r.loaded_at
FROM reviews r
JOIN users u ON u.user_id = r.user_id
JOIN products p ON p.parent_asin = r.parent_asin
WHERE r.rating BETWEEN 1 AND 5 AND r.user_id <> '' AND r.parent_asin <> ''

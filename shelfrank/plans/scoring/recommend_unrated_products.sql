SELECT num_id, row_number() OVER (PARTITION BY num_id ORDER BY score DESC, num_product)::INT AS rank,
       num_product, p.parent_asin, score
FROM ${exhaustive_scores}
JOIN users u ON u.num = num_id
JOIN products p ON p.num = num_product
WHERE p.parent_asin <> '' AND p.parent_asin IN (SELECT parent_asin FROM meta)
  AND NOT EXISTS (
      SELECT 1 FROM reviews r WHERE r.user_id = u.user_id AND r.user_id <> '' AND r.parent_asin = p.parent_asin)
QUALIFY rank <= 10

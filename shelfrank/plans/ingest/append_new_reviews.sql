SELECT 'stored' AS origin, review_id AS source_id, user_id, parent_asin, rating, reviewed_at FROM reviews
UNION ALL
SELECT 'added', min(line_id), user_id, parent_asin, arg_min(rating, line_id), reviewed_at
FROM ${parsed_review_lines} l
WHERE status = 'loaded' AND NOT EXISTS (
    SELECT 1 FROM reviews r
    WHERE r.user_id = l.user_id AND r.parent_asin = l.parent_asin
      AND r.reviewed_at IS NOT DISTINCT FROM l.reviewed_at)
GROUP BY user_id, parent_asin, reviewed_at

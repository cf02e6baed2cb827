WITH parsed AS ${parsed_review_lines}
SELECT line_id, status, user_id, parent_asin, asin, rating, review_text, reviewed_at
FROM parsed WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, status FROM parsed WHERE status <> 'loaded'

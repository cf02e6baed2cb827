SELECT DISTINCT user_id, parent_asin, rating, reviewed_at FROM ${parsed_review_lines} WHERE status = 'loaded'

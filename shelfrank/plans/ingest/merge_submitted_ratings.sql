WITH candidates AS (
    SELECT user_id, parent_asin, rating, reviewed_at AS rated_at, 'review' AS origin, review_id AS source_id
    FROM reviews WHERE rating BETWEEN 1 AND 5
    UNION ALL
    SELECT user_id, parent_asin, try_cast(stars AS DOUBLE), requested_at, 'site', request_id
    FROM site_requests JOIN users ON num = user_num
    WHERE route = 'rate' AND stars IN ('1', '2', '3', '4', '5')
)
SELECT user_id, parent_asin, rating, rated_at, origin
FROM candidates
WHERE user_id <> '' AND parent_asin <> ''
QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin
                           ORDER BY rated_at DESC NULLS LAST, origin = 'site' DESC, source_id DESC) = 1

SELECT parent_asin, count(rating) AS review_count, avg(rating) AS review_average,
       [count(*) FILTER (floor(rating) = 1), count(*) FILTER (floor(rating) = 2), count(*) FILTER (floor(rating) = 3),
        count(*) FILTER (floor(rating) = 4), count(*) FILTER (floor(rating) = 5)] AS star_counts,
       meta_id IS NOT NULL AS in_catalog, average_rating, rating_number
FROM (SELECT parent_asin, rating FROM reviews WHERE rating BETWEEN 1 AND 5 AND parent_asin <> '')
FULL JOIN ${catalog_documents} USING (parent_asin)
GROUP BY ALL

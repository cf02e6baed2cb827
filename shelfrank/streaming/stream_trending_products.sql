SELECT last_day, row_number() OVER (PARTITION BY last_day ORDER BY count(*) DESC, parent_asin)::INT AS rank,
       parent_asin, count(*) AS review_count, avg(rating) AS mean_rating
FROM (SELECT *, reviewed_at::DATE + unnest(range(7))::INT AS last_day FROM reviews)
WHERE rating BETWEEN 1 AND 5 AND parent_asin <> '' AND reviewed_at IS NOT NULL
GROUP BY last_day, parent_asin
QUALIFY rank <= 10

SELECT row_number() OVER (ORDER BY avg(rating) DESC, count(*) DESC, parent_asin)::INT AS rank,
       parent_asin, avg(rating) AS average_rating, count(*) AS rating_number
FROM reviews
WHERE rating BETWEEN 1 AND 5 AND parent_asin <> ''
GROUP BY parent_asin HAVING count(*) >= 50
QUALIFY rank <= 10

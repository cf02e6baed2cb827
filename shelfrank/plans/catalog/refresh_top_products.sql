WITH eligible AS (
    SELECT parent_asin, if(isnan(average_rating), NULL, average_rating) AS average_rating, rating_number
    FROM meta WHERE rating_number >= 50
)
SELECT row_number() OVER (
           ORDER BY average_rating DESC NULLS LAST, rating_number DESC, parent_asin NULLS LAST)::INT AS rank, *
FROM eligible
QUALIFY rank <= 10

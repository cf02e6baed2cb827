WITH levels AS (
    SELECT parent_asin, if(isnan(average_rating), NULL, average_rating) AS average_rating, rating_number, categories,
           unnest(range(1, len(categories) + 1)) AS depth
    FROM ${catalog_documents} WHERE rating_number >= 50
), named AS (
    SELECT *, array_to_string(categories[1:depth], ' > ') AS category
    FROM levels WHERE list_count(categories[1:depth]) = depth
)
SELECT category,
       row_number() OVER (PARTITION BY category
                          ORDER BY average_rating DESC NULLS LAST, rating_number DESC, parent_asin)::INT AS rank,
       parent_asin, average_rating, rating_number
FROM named
QUALIFY rank <= 10

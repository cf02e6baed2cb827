WITH vectors AS (
    SELECT id, features::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm FROM item_factors
), pairs AS (
    SELECT a.id AS product1, b.id AS product2,
           round(list_dot_product(a.vector, b.vector) / (a.norm * b.norm), 6) AS similarity
    FROM vectors a JOIN vectors b ON a.id <> b.id
    WHERE a.norm > 0 AND b.norm > 0
)
SELECT product1, row_number() OVER (PARTITION BY product1 ORDER BY similarity DESC, product2)::INT AS rank,
       product2, similarity
FROM pairs
QUALIFY rank <= 10

WITH served AS (
    SELECT DISTINCT num_id, slot, num_product FROM served_recommendations WHERE num_product IS NOT NULL
), vectors AS (
    SELECT id, features::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm FROM item_factors
), candidates AS (
    SELECT DISTINCT s.*, nullif(t.num_product, s.num_product) AS because_product
    FROM served s JOIN ${rating_triples} t ON t.num_id = s.num_id AND t.rating >= 4
), reasons AS (
    SELECT num_id, slot, because_product,
           round(list_dot_product(a.vector, b.vector) / (a.norm * b.norm), 6) AS similarity
    FROM candidates
    JOIN vectors a ON a.id = num_product AND a.norm > 0
    JOIN vectors b ON b.id = because_product AND b.norm > 0
    QUALIFY row_number() OVER (PARTITION BY num_id, slot ORDER BY similarity DESC, because_product) = 1
)
SELECT * FROM served LEFT JOIN reasons USING (num_id, slot)

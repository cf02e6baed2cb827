-- Odd steps set the products' biases and even steps the users'.
WITH RECURSIVE triples AS (
    SELECT *, avg(rating) OVER () AS global_mean FROM ${rating_triples}
), ends AS (
    SELECT 'user' AS entity, num_id AS id, num_product AS other, rating, global_mean FROM triples
    UNION ALL SELECT 'product', num_product, num_id, rating, global_mean FROM triples
), steps AS (
    SELECT DISTINCT 0 AS step, 'user' AS entity, num_id AS id, 0::BIGINT AS rating_count, global_mean, 0::DOUBLE AS bias
    FROM triples
    UNION ALL
    SELECT s.step + 1, e.entity, e.id, count(*), e.global_mean,
           sum(e.rating - e.global_mean - s.bias) / (count(*) + 10)
    FROM steps s JOIN ends e ON e.other = s.id AND e.entity <> s.entity
    WHERE s.step < 20
    GROUP BY s.step, e.entity, e.id, e.global_mean
)
SELECT * EXCLUDE (step) FROM steps WHERE step >= 19

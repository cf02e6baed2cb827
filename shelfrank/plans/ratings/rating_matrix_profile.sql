WITH triples AS ${rating_triples}, per_id AS (
    SELECT 'user' AS entity, count(rating) AS n, count(DISTINCT num_product) AS pairs, sum(rating) AS stars
    FROM users LEFT JOIN triples ON num_id = num GROUP BY num
    UNION ALL
    SELECT 'product', count(rating), count(DISTINCT num_id), sum(rating)
    FROM products LEFT JOIN triples ON num_product = num GROUP BY num
)
SELECT entity, CASE WHEN n = 0 THEN 0 ELSE 2 ** floor(log2(n)) END::BIGINT AS band, count(*) AS id_count,
       sum(n)::BIGINT AS triple_count, sum(pairs)::BIGINT AS pair_count, sum(stars) / sum(n) AS mean_rating
FROM per_id
GROUP BY ALL

WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY num_product) AS audience
    FROM (SELECT DISTINCT num_id, num_product FROM ${rating_triples})
), pairs AS (
    SELECT a.num_product AS product1, b.num_product AS product2, count(*) AS shared_users,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM members a JOIN members b ON a.num_id = b.num_id AND a.num_product <> b.num_product
    GROUP BY a.num_product, b.num_product, a.audience, b.audience
)
SELECT product1,
       row_number() OVER (PARTITION BY product1 ORDER BY jaccard DESC, shared_users DESC, product2)::INT AS rank,
       product2, shared_users, jaccard
FROM pairs WHERE shared_users >= 2
QUALIFY rank <= 10

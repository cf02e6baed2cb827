WITH triples AS ${rating_triples}, listed AS (
    SELECT product1, unnest(recommendations) AS id, generate_subscripts(recommendations, 1) AS slot
    FROM served_neighbours
), tally AS (
    SELECT num_id, id AS num_product, count(DISTINCT product1) AS votes, min(slot)::INT AS best_slot
    FROM triples JOIN listed ON product1 = triples.num_product
    WHERE rating >= 4 AND id IS NOT NULL
    GROUP BY num_id, id
)
SELECT num_id, row_number() OVER (PARTITION BY num_id ORDER BY votes DESC, best_slot, num_product)::INT AS rank,
       num_product, votes, best_slot
FROM tally ANTI JOIN triples USING (num_id, num_product)
QUALIFY rank <= 10

-- The rounded score of every user for every product: what the vector search avoids computing.
SELECT u.id AS num_id, i.id AS num_product,
       round(list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]), 6) AS score
FROM user_factors u, item_factors i

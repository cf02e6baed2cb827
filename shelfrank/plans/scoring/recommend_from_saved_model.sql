SELECT num_id, user_id, row_number() OVER (PARTITION BY num_id ORDER BY score DESC, num_product)::INT AS rank,
       num_product, score
FROM ${exhaustive_scores} JOIN users ON num = num_id
QUALIFY rank <= 10

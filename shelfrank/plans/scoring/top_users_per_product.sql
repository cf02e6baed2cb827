SELECT num_product, row_number() OVER (PARTITION BY num_product ORDER BY score DESC, num_id)::INT AS rank,
       num_id, user_id, score
FROM ${exhaustive_scores} JOIN users ON num = num_id
QUALIFY rank <= 10

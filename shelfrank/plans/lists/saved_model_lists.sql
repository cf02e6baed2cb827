-- The ten products of highest score for every user vector.
SELECT num_id, row_number() OVER (PARTITION BY num_id ORDER BY score DESC, num_product)::INT AS slot,
       num_product, score AS rating
FROM ${exhaustive_scores}
QUALIFY slot <= 10

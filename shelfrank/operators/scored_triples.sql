-- Every triple with the saved model's prediction, which is null where a vector is missing.
SELECT t.*, u.id IS NULL AS cold_user, i.id IS NULL AS cold_product,
       list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS prediction
FROM ${dated_triples} t
LEFT JOIN user_factors u ON u.id = t.num_id
LEFT JOIN item_factors i ON i.id = t.num_product

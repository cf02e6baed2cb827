SELECT review_id, num_id, num_product, rating, prediction FROM ${scored_triples} WHERE prediction IS NOT NULL

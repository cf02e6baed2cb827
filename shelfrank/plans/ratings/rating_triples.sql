SELECT review_id, num_id, num_product, rating FROM ${dated_triples}

-- The elements of the neighbour list that each product key's page shows.
SELECT page_asin, generate_subscripts(recommendations, 1)::INT AS slot, unnest(recommendations) AS num_product
FROM (SELECT parent_asin AS page_asin, min(num) AS product1 FROM products WHERE parent_asin <> '' GROUP BY ALL)
JOIN served_neighbours USING (product1)

WITH entries AS (SELECT DISTINCT entity, id_key, num FROM ${parsed_id_lines} WHERE problem IS NULL)
SELECT r.line_id, u.num AS num_id, p.num AS num_product, r.rating,
       list_dot_product(uf.features::DOUBLE[], pf.features::DOUBLE[]) AS prediction
FROM ${parsed_review_lines} r
JOIN entries u ON u.entity = 'user' AND u.id_key = r.user_id
JOIN entries p ON p.entity = 'product' AND p.id_key = r.asin
JOIN user_factors uf ON uf.id = u.num
JOIN item_factors pf ON pf.id = p.num

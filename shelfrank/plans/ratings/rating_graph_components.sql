WITH RECURSIVE pairs AS (
    SELECT DISTINCT num_id, num_product FROM ${rating_triples}
), labels(num_product, component_id) USING KEY (num_product) AS (
    SELECT DISTINCT num_product, num_product FROM pairs
    UNION ALL
    SELECT p.num_product, min(u.lowest)
    FROM (SELECT num_id, min(component_id) AS lowest FROM labels JOIN pairs USING (num_product) GROUP BY num_id) u
    JOIN pairs p USING (num_id)
    JOIN recurring.labels known ON known.num_product = p.num_product AND u.lowest < known.component_id
    GROUP BY p.num_product
), nodes AS (
    SELECT 'product' AS entity, num_product AS id, component_id FROM labels
    UNION SELECT 'user', num_id, component_id FROM labels JOIN pairs USING (num_product)
)
SELECT *, count(*) FILTER (entity = 'user') OVER (PARTITION BY component_id) AS user_count,
       count(*) FILTER (entity = 'product') OVER (PARTITION BY component_id) AS product_count
FROM nodes

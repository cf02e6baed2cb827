WITH paths AS (
    SELECT p.num, coalesce(d.categories, []) AS names, f.features::DOUBLE[] AS features
    FROM products p
    LEFT JOIN ${catalog_documents} d USING (parent_asin)
    LEFT JOIN item_factors f ON f.id = p.num
), levels AS (
    SELECT num, features, depth, names[1:depth] AS level
    FROM (SELECT *, unnest(range(len(names) + 1)) AS depth FROM paths)
    WHERE list_count(names[1:depth]) = depth
), axes AS (
    SELECT level, axis, count(*) AS donor_count, avg(value) AS mean
    FROM (SELECT level, unnest(features) AS value, generate_subscripts(features, 1) AS axis
          FROM levels WHERE list_dot_product(features, features) > 0)
    GROUP BY ALL
)
SELECT num AS num_product, depth::INT AS shared_depth, donor_count, list(mean ORDER BY axis) AS features
FROM levels JOIN axes USING (level)
WHERE levels.features IS NULL
GROUP BY num, depth, donor_count
QUALIFY depth = max(depth) OVER (PARTITION BY num)

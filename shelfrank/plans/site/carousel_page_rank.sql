WITH RECURSIVE links AS (
    SELECT DISTINCT product1 AS source, target
    FROM (SELECT product1, unnest(recommendations) AS target FROM served_neighbours)
    WHERE product1 <> target AND product1 IN (SELECT num FROM products) AND target IN (SELECT num FROM products)
), nodes AS (
    SELECT num, count(*) OVER () AS n,
           (SELECT count(*) FROM links WHERE target = num) AS in_links,
           (SELECT count(*) FROM links WHERE source = num) AS out_links
    FROM products
), steps AS (
    SELECT 0 AS step, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, num, n, in_links, out_links,
           0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(sum(score) FILTER (out_links = 0) OVER (), 0) / n)
    FROM steps
    LEFT JOIN (SELECT target, sum(score / out_links) AS received FROM steps JOIN links ON source = num GROUP BY target)
           ON target = num
    WHERE step < 20
)
SELECT num AS num_product, in_links, out_links, score FROM steps WHERE step = 20

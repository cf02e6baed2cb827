WITH judged AS (
    SELECT parent_asin, asin,
           CASE WHEN asin = parent_asin THEN 'kept'
                WHEN asin <> '' AND asin IN (SELECT parent_asin FROM products) THEN 'misdirected'
                ELSE 'lost' END AS fate
    FROM reviews WHERE parent_asin <> '' AND parent_asin IN (SELECT parent_asin FROM products)
)
SELECT parent_asin, count(*) AS review_count, count(*) FILTER (fate = 'kept') AS kept_count,
       count(*) FILTER (fate = 'misdirected') AS misdirected_count, count(*) FILTER (fate = 'lost') AS lost_count,
       count(DISTINCT asin) FILTER (asin NOT IN ('', parent_asin)) AS variant_count
FROM judged
GROUP BY parent_asin

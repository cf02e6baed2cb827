WITH scored AS (
    SELECT user_num, r.parent_asin, e.num_product, min(e.slot) AS slot,
           round(list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]), 6) AS score
    FROM site_requests r
    JOIN user_factors u ON u.id = r.user_num
    JOIN ${page_entries} e ON e.page_asin = r.parent_asin
    LEFT JOIN item_factors i ON i.id = e.num_product
    WHERE route = 'product' AND e.num_product IS NOT NULL
    GROUP BY ALL
)
SELECT user_num, parent_asin,
       row_number() OVER (PARTITION BY user_num, parent_asin ORDER BY score DESC NULLS LAST, slot)::INT AS rank,
       num_product, slot, score
FROM scored

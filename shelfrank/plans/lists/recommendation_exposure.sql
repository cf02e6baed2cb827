WITH reach AS (
    SELECT num AS num_product, parent_asin, count(DISTINCT num_id) AS user_count,
           count(DISTINCT num_id) FILTER (slot = 1) AS first_slot_count
    FROM products LEFT JOIN served_recommendations s ON s.num_product = num
    GROUP BY num, parent_asin
)
SELECT *, user_count / nullif(sum(user_count) OVER (), 0) AS exposure_share,
       sum(user_count) OVER (ORDER BY user_count DESC) / nullif(sum(user_count) OVER (), 0) AS cumulative_share
FROM reach

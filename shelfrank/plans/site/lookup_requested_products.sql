SELECT parent_asin, meta_id, title, average_rating, price,
       count(DISTINCT request_id) AS request_count, count(DISTINCT user_num) AS viewer_count
FROM site_requests JOIN ${catalog_documents} USING (parent_asin)
WHERE route = 'product'
GROUP BY ALL

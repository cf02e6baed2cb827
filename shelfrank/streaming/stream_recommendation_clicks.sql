SELECT v.request_id, v.user_num, v.parent_asin, min(s.slot) AS slot,
       first(h.request_id ORDER BY h.requested_at DESC, h.request_id DESC) AS home_request_id
FROM site_requests v
JOIN products p ON p.parent_asin = v.parent_asin
JOIN served_recommendations s ON s.num_id = v.user_num AND s.num_product = p.num
JOIN site_requests h ON h.user_num = v.user_num AND h.route = 'index'
                    AND v.requested_at BETWEEN h.requested_at AND h.requested_at + INTERVAL 30 MINUTE
WHERE v.route = 'product' AND v.parent_asin <> ''
GROUP BY ALL

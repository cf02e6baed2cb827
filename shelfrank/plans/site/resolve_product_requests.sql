WITH asked AS (
    SELECT DISTINCT request_id, parent_asin FROM site_requests WHERE route = 'product'
), pages AS (
    SELECT m.parent_asin, min(p.num) AS num
    FROM meta m LEFT JOIN products p ON p.parent_asin = m.parent_asin
    WHERE m.parent_asin <> '' GROUP BY ALL
)
SELECT request_id, a.parent_asin,
       CASE WHEN p.parent_asin IS NULL THEN 'not_found' WHEN num IS NULL THEN 'no_id'
            WHEN recommendations IS NULL THEN 'no_neighbours' ELSE 'ok' END AS status,
       num, len(recommendations)::INT AS neighbour_count
FROM asked a
LEFT JOIN pages p ON p.parent_asin = a.parent_asin
LEFT JOIN served_neighbours ON product1 = num

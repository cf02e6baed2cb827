WITH fresh AS (
    SELECT * FROM ${saved_model_lists}
    WHERE num_id IN (
        SELECT user_num FROM site_requests
        WHERE route = 'index' AND requested_at > (SELECT max(requested_at) FROM site_requests) - INTERVAL 168 HOUR)
)
SELECT *, true AS refreshed FROM fresh
UNION
SELECT num_id, slot, num_product, rating, false FROM served_recommendations ANTI JOIN fresh USING (num_id)

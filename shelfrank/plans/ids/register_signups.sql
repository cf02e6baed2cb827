WITH decided AS (
    SELECT request_id, user_name,
           CASE WHEN coalesce(user_name, '') = '' THEN 'invalid'
                WHEN user_name IN (SELECT user_id FROM users) THEN 'taken'
                WHEN row_number() OVER (PARTITION BY user_name ORDER BY requested_at, request_id) > 1 THEN 'taken'
                ELSE 'created' END AS status
    FROM (SELECT DISTINCT * FROM site_requests WHERE route = 'signup')
)
SELECT *, CASE WHEN status = 'created' THEN (SELECT coalesce(max(num), -1) FROM users)
                    + row_number() OVER (PARTITION BY status ORDER BY user_name) END AS num
FROM decided

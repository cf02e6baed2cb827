WITH attempts AS (
    SELECT DISTINCT request_id,
           CASE WHEN regexp_full_match(user_name, ' *[+-]?[0-9]+ *') THEN try_cast(user_name AS BIGINT) END AS num
    FROM site_requests WHERE route = 'login'
)
SELECT request_id,
       CASE WHEN a.num IS NULL THEN 'invalid' WHEN u.num IS NULL THEN 'unknown' ELSE 'ok' END AS status,
       a.num, u.user_id
FROM attempts a LEFT JOIN users u ON u.num = a.num

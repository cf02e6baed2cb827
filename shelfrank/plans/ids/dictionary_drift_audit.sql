WITH exported AS (
    SELECT entity, id_key, list_sort(list(DISTINCT num)) AS nums
    FROM ${parsed_id_lines} WHERE problem IS NULL GROUP BY ALL
), live AS (
    SELECT entity, id_key, list_sort(list(num)) AS nums
    FROM (SELECT 'user' AS entity, user_id AS id_key, num FROM users
          UNION ALL SELECT 'product', parent_asin, num FROM products)
    WHERE id_key <> '' GROUP BY ALL
)
SELECT entity, id_key,
       CASE WHEN e.nums IS NULL THEN 'added' WHEN l.nums IS NULL THEN 'removed' ELSE 'renumbered' END AS change,
       coalesce(e.nums, []) AS exported_nums, coalesce(l.nums, []) AS live_nums
FROM exported e FULL JOIN live l USING (entity, id_key)
WHERE e.nums IS DISTINCT FROM l.nums

-- Each product's document.
SELECT * FROM meta
WHERE meta_id IN (SELECT min(meta_id) FROM meta WHERE parent_asin <> '' GROUP BY parent_asin)

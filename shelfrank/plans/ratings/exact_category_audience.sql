-- The true numbers that approx_category_audience estimates.
SELECT department, coalesce(month, 'all') AS period, count(*) AS review_count,
       count(DISTINCT user_id) AS reviewer_count
FROM (SELECT categories[2] AS department, strftime(reviewed_at, '%Y-%m') AS month, user_id
      FROM reviews JOIN ${catalog_documents} USING (parent_asin))
WHERE department IS NOT NULL AND month IS NOT NULL AND user_id <> ''
GROUP BY department, ROLLUP (month)

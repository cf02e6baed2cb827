SELECT coalesce(stars, 'all') AS segment, count(*) AS triple_count, count(prediction) AS scored_count,
       count(*) FILTER (cold_user) AS cold_user_count, count(*) FILTER (cold_product) AS cold_product_count,
       sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(abs(prediction - rating)) AS mae
FROM (SELECT *, floor(rating)::INT::VARCHAR AS stars FROM ${scored_triples})
GROUP BY ROLLUP (stars)

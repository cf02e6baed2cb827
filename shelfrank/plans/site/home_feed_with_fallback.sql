WITH personal AS (
    SELECT num_id, parent_asin, title, min(slot) AS place
    FROM ${user_feed} WHERE num_id IN (SELECT num FROM users) GROUP BY ALL
), best AS (
    SELECT parent_asin, title,
           row_number() OVER (ORDER BY if(isnan(average_rating), NULL, average_rating) DESC NULLS LAST,
                                       rating_number DESC, parent_asin) AS place
    FROM ${catalog_documents} WHERE rating_number >= 50
    QUALIFY place <= 10
), offers AS (
    SELECT *, 'personal' AS source FROM personal
    UNION ALL
    SELECT *, 'top' FROM (SELECT num AS num_id, best.* FROM users, best) ANTI JOIN personal USING (num_id, parent_asin)
)
SELECT num_id, row_number() OVER (PARTITION BY num_id ORDER BY source = 'top', place)::INT AS position,
       parent_asin, source, title
FROM offers
QUALIFY position <= 10

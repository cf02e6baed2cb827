WITH old AS (
    SELECT num_id, list_distinct(list(num_product)) AS ids
    FROM served_recommendations WHERE num_id IN (SELECT id FROM user_factors) GROUP BY num_id
), new AS (
    SELECT num_id, list(num_product) AS ids FROM ${saved_model_lists} GROUP BY num_id
)
SELECT num_id, len(list_intersect(old.ids, coalesce(new.ids, [])))::INT AS kept_count,
       coalesce(len(new.ids), 0)::INT - kept_count AS added_count,
       len(old.ids)::INT - kept_count AS dropped_count,
       kept_count / nullif(kept_count + added_count + dropped_count, 0) AS overlap
FROM old LEFT JOIN new USING (num_id)

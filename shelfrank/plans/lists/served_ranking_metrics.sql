WITH relevant AS (
    SELECT t.num_id, t.num_product, min(s.slot) AS slot
    FROM ${dated_triples} t
    LEFT JOIN served_recommendations s
           ON s.num_id = t.num_id AND s.num_product = t.num_product AND s.slot BETWEEN 1 AND 10
    WHERE t.rating >= 4 AND t.reviewed_at >= TIMESTAMP '2024-10-01'
      AND t.num_id IN (SELECT num_id FROM served_recommendations)
    GROUP BY ALL
)
SELECT num_id, count(*) AS relevant_count, count(slot) AS hit_count, count(slot) / 10 AS precision,
       count(slot) / count(*) AS recall, coalesce(1 / min(slot), 0) AS reciprocal_rank,
       coalesce(sum(1 / log2(slot + 1)), 0)
           / list_sum([1 / log2(place + 1) FOR place IN range(1, least(10, count(*)) + 1)]) AS ndcg
FROM relevant
GROUP BY num_id

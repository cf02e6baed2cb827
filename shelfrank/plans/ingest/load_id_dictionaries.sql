WITH parsed AS ${parsed_id_lines}
SELECT line_id, entity,
       CASE WHEN line_id > min(line_id) OVER (PARTITION BY entity, id_key, num) THEN 'repeat'
            WHEN count(DISTINCT num) OVER (PARTITION BY entity, id_key) > 1 THEN 'conflict'
            WHEN count(DISTINCT id_key) OVER (PARTITION BY entity, num) > 1 THEN 'conflict'
            ELSE 'loaded' END AS status,
       id_key, num
FROM parsed WHERE problem IS NULL
UNION ALL
SELECT line_id, entity, problem, NULL, NULL FROM parsed WHERE problem IS NOT NULL

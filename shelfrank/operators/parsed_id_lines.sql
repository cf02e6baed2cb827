-- Dictionary lines other than headers, each judged on its own.
WITH split AS (
    SELECT line_id, entity,
           regexp_extract(raw_line, '^("(?:[^"]|"")*"|[^",]*)(,)("(?:[^"]|"")*"|[^",]*)$', ['a', 'comma', 'b']) AS f
    FROM id_lines
    WHERE raw_line IS NULL OR raw_line NOT IN ('user_id,num', 'parent_asin,num')
), unquoted AS (
    SELECT line_id, entity, coalesce(f.comma = ',', false) AS is_pair,
           CASE WHEN f.a LIKE '"%' THEN replace(f.a[2:-2], '""', '"') ELSE f.a END AS id_key,
           CASE WHEN f.b LIKE '"%' THEN f.b[2:-2] ELSE f.b END AS digits
    FROM split
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(digits, ' *[+-]?[0-9]+ *') THEN try_cast(digits AS BIGINT) END AS num
    FROM unquoted
)
SELECT line_id, entity, id_key, num,
       CASE WHEN NOT is_pair THEN 'malformed'
            WHEN id_key = '' THEN 'missing_key'
            WHEN num IS NULL THEN 'bad_num' END AS problem
FROM typed

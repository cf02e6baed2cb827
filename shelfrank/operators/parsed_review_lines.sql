-- Review lines as typed columns with a status.
WITH objects AS (
    SELECT line_id,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS line
    FROM review_lines
), members AS (
    SELECT line_id, line,
           CASE WHEN json_type(line, '$.user_id') = 'VARCHAR' THEN line ->> 'user_id' END AS user_id,
           CASE WHEN json_type(line, '$.parent_asin') = 'VARCHAR' THEN line ->> 'parent_asin' END AS parent_asin,
           CASE WHEN json_type(line, '$.asin') = 'VARCHAR' THEN line ->> 'asin' END AS asin,
           CASE WHEN json_type(line, '$.text') = 'VARCHAR' THEN line ->> 'text' END AS review_text,
           CASE WHEN json_type(line, '$.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (line ->> 'rating')::DOUBLE END AS rating,
           CASE WHEN json_type(line, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(line ->> 'timestamp' AS BIGINT) END AS millis
    FROM objects
)
SELECT line_id, user_id, parent_asin, asin, rating, review_text,
       CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN epoch_ms(millis) END AS reviewed_at,
       CASE WHEN line IS NULL THEN 'malformed'
            WHEN coalesce(user_id, '') = '' OR coalesce(parent_asin, '') = '' THEN 'missing_key'
            WHEN rating BETWEEN 1 AND 5 THEN 'loaded'
            ELSE 'bad_rating' END AS status
FROM members

-- A numeric price is cut from the line's text. That assumes no nested member of the same name before it.
WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line END AS line FROM meta_lines
)
SELECT line_id, line ->> 'parent_asin' AS parent_asin,
       CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN line ->> 'title' END AS title,
       CASE WHEN json_type(line, '$.average_rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (line ->> 'average_rating')::DOUBLE END AS average_rating,
       CASE WHEN json_type(line, '$.rating_number') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(line ->> 'rating_number' AS BIGINT) END AS rating_number,
       CASE WHEN json_type(line, '$.price') = 'VARCHAR' THEN line ->> 'price'
            WHEN json_type(line, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN regexp_extract(line, '"price"\s*:\s*([-+.0-9eE]+)', 1) END AS price,
       CASE WHEN json_type(line, '$.images') = 'ARRAY'
            THEN [CASE WHEN json_type(image, '$.large') = 'VARCHAR' THEN image ->> 'large' END
                  FOR image IN json_extract(line, '$.images[*]')] END AS image_urls,
       CASE WHEN json_type(line, '$.categories') = 'ARRAY'
             AND list_has_all(['VARCHAR', 'NULL'], json_type(line, '$.categories[*]'))
            THEN json_extract_string(line, '$.categories[*]') END AS categories,
       CASE WHEN json_type(line, '$.details') = 'OBJECT'
            THEN list_sort([{'key': e[1], 'value': e[2]} FOR e IN
                            list_zip(json_keys(line, '$.details'), json_extract_string(line, '$.details.*'))])
            END AS details
FROM objects
WHERE json_type(line, '$.parent_asin') = 'VARCHAR' AND (line ->> 'parent_asin') <> ''

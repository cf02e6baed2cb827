-- Averages outside 0.001 to ten million are spelled with an exponent, which this statement leaves out.
SELECT meta_id, parent_asin, title,
       CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN price::DOUBLE END AS price,
       replace(average_rating::VARCHAR, 'nan', 'NaN') AS average_rating,
       rating_number::VARCHAR AS rating_number,
       '[' || array_to_string([CASE WHEN image IS NULL THEN 'null'
                                    ELSE '{' || coalesce(image.large, 'null') || '}' END FOR image IN images], ', ')
           || ']' AS images,
       '[' || array_to_string([coalesce(name, 'null') FOR name IN categories], ', ') || ']' AS categories,
       '{' || array_to_string([e.key || ' -> ' || coalesce(e.value, 'null') FOR e IN map_entries(details)], ', ')
           || '}' AS details
FROM meta

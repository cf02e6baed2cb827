WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
        )) AS shingle FROM texts WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT source, target FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
    ) JOIN sizes s ON s.doc_id = source JOIN sizes t ON t.doc_id = target
    WHERE 100 * common >= 90 * (s.n_shingles + t.n_shingles - common)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles

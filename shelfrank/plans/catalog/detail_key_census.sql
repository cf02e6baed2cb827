WITH entries AS (
    SELECT unnest(map_keys(details)) AS detail_key, nullif(unnest(map_values(details)), '') AS value FROM meta
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY detail_key, value) AS uses FROM entries
)
SELECT detail_key, count(*) AS row_count, count(value) AS filled_count, count(DISTINCT value) AS distinct_values,
       first(value ORDER BY uses DESC, value) AS top_value,
       count(*) OVER (PARTITION BY translate(trim(detail_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz')) AS spelling_count
FROM counted
GROUP BY detail_key

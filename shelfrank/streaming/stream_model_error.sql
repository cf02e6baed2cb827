SELECT time_bucket(INTERVAL 12 HOUR, reviewed_at) AS period_start, count(*) AS triple_count,
       count(*) FILTER (loaded_at > reviewed_at + INTERVAL 12 HOUR) AS late_count,
       count(prediction) AS scored_count, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM ${scored_triples}
WHERE reviewed_at IS NOT NULL
GROUP BY ALL

SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS time, avg(scrap_rate) AS value, machine_id AS metric
FROM {{scrap_in_range}}
GROUP BY ALL
ORDER BY time, metric

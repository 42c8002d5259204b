SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS time,
       sum(good_units)::BIGINT AS good_units, sum(scrap_units)::BIGINT AS scrap_units
FROM {{scrap_in_range}}
GROUP BY ALL
ORDER BY time

SELECT machine_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS readings, count(*) FILTER (temperature > 75) AS hot_readings,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM readings WHERE isfinite(temperature)
)
GROUP BY machine_id, window_start
HAVING hot_readings >= 3 AND 2 * hot_readings >= count(*)

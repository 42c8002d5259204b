SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour,
       avg(avg_temperature_all) AS avg_temp, avg(avg_speed_all) AS avg_speed, avg(avg_oee_all) AS avg_oee,
       avg(availability_percentage) AS avg_availability, sum(total_alarms)::BIGINT AS total_alarms
FROM factory_kpis
WHERE window_start >= '2025-03-31 12:00:00+00'
GROUP BY ALL
ORDER BY hour

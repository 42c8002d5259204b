-- Five-minute KPIs of each scope in "all_readings".
SELECT scope,
       time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT machine_id) AS active_machines,
       avg(temperature) AS avg_temperature_all, avg(speed) AS avg_speed_all, avg(oee) AS avg_oee_all,
       count(*) FILTER (alarm) AS total_alarms,
       100 * count(*) FILTER (state = 'RUNNING')
           / greatest(count(*) FILTER (state IN ('RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR')), 1)
           AS availability_percentage,
       (coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0))::BIGINT AS total_production_estimate
FROM all_readings
GROUP BY scope, window_start

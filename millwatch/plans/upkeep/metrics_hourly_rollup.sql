SELECT machine_id, time_bucket(INTERVAL 1 HOUR, window_start) AS hour, count(*) AS windows,
       coalesce(sum(total_readings), 0)::BIGINT AS total_readings,
       coalesce(sum(alarm_count), 0)::BIGINT AS alarm_count,
       sum(avg_temperature * weight) / sum(weight) FILTER (avg_temperature IS NOT NULL) AS avg_temperature,
       sum(avg_speed * weight) / sum(weight) FILTER (avg_speed IS NOT NULL) AS avg_speed,
       sum(avg_oee * weight) / sum(weight) FILTER (avg_oee IS NOT NULL) AS avg_oee,
       min(min_temperature) AS min_temperature,
       max(max_temperature) AS max_temperature,
       100 * coalesce(sum(running_seconds), 0)
           / greatest(sum(list_sum([running_seconds, idle_seconds, maintenance_seconds, error_seconds])), 1)
           AS availability_pct
FROM (SELECT *, if(total_readings > 0, total_readings, NULL) AS weight FROM {{current_windows}})
GROUP BY machine_id, hour

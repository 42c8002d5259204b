-- Five-minute metrics of "ordered_readings", whose "position" says which reading is first and last.
SELECT machine_id,
       time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       avg(speed) AS avg_speed, max(speed) AS max_speed,
       avg(oee) AS avg_oee, min(oee) AS min_oee,
       0 AS production_delta,
       count(*) FILTER (alarm) AS alarm_count,
       count(*) FILTER (state = 'RUNNING') AS running_seconds,
       count(*) FILTER (state = 'MAINTENANCE') AS maintenance_seconds,
       count(*) FILTER (state = 'IDLE') AS idle_seconds,
       count(*) FILTER (state = 'ERROR') AS error_seconds,
       count(*) AS total_readings,
       first(operator_name ORDER BY position) AS operator_name,
       first(shift ORDER BY position) AS shift,
       first(location ORDER BY position) AS location,
       first(firmware_version ORDER BY position) AS firmware_version,
       first(job_id ORDER BY position) AS job_id,
       first(job_progress ORDER BY position) AS job_progress,
       first(target_units ORDER BY position) AS target_units,
       first(produced_units ORDER BY position) AS produced_units,
       last(total_good_units ORDER BY position) AS good_units,
       last(total_scrap_units ORDER BY position) AS scrap_units,
       if(first(produced_units ORDER BY position) > 0,
          last(total_scrap_units ORDER BY position) / first(produced_units ORDER BY position), 0) AS scrap_rate,
       first(order_start_time ORDER BY position) AS order_start_time,
       first(elapsed_time_sec ORDER BY position) AS elapsed_time_sec,
       avg(quality_score) AS avg_quality_score,
       sum(error_count)::BIGINT AS defect_count,
       sum(downtime_incidents)::BIGINT AS downtime_incidents
FROM ordered_readings
GROUP BY machine_id, window_start

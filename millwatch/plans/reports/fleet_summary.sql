SELECT machines AS active_machines,
       coalesce(round(try_cast(temperature AS DECIMAL(38, 10)), 1)::DOUBLE, temperature, 0) AS avg_temperature,
       coalesce(round(try_cast(oee AS DECIMAL(38, 10)), 3)::DOUBLE, oee, 0) AS avg_oee,
       coalesce(alarms, 0)::BIGINT AS total_alarms,
       coalesce(round(try_cast(scrap AS DECIMAL(38, 10)), 4)::DOUBLE, scrap, 0) AS avg_scrap_rate,
       coalesce(errors, 0)::BIGINT AS total_error_seconds
FROM (
    SELECT count(DISTINCT machine_id) AS machines, avg(avg_temperature) AS temperature, avg(avg_oee) AS oee,
           sum(alarm_count) AS alarms, avg(scrap_rate) AS scrap, sum(error_seconds) AS errors
    FROM {{current_windows}}
    WHERE window_start >= '2025-04-01 11:00:00+00'
)

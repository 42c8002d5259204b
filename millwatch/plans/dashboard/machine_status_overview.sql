SELECT machine_id, window_start AS last_update,
       coalesce(round(try_cast(avg_temperature AS DECIMAL(38, 10)), 1)::DOUBLE, avg_temperature) AS avg_temperature,
       coalesce(round(try_cast(avg_speed AS DECIMAL(38, 10)), 1)::DOUBLE, avg_speed) AS avg_speed,
       coalesce(round(try_cast(avg_oee AS DECIMAL(38, 10)), 3)::DOUBLE, avg_oee) AS avg_oee,
       alarm_count, operator_name, shift, location
FROM {{windows_in_range}}
QUALIFY window_start = max(window_start) OVER (PARTITION BY machine_id)
ORDER BY machine_id

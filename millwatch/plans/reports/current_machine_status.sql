WITH windows AS {{current_windows}}
SELECT machine_id, avg_temperature, max_temperature, avg_speed, avg_oee, alarm_count,
       running_pct AS availability_pct, error_pct, scrap_rate, good_units, scrap_units, produced_units,
       avg_quality_score, defect_count, downtime_incidents, operator_name, shift, location,
       window_start, window_end, health_score
FROM {{health_of_windows}}
WHERE window_start >= '2025-04-01 11:55:00+00'
ORDER BY machine_id, window_start DESC

WITH windows AS {{current_windows}}
SELECT machine_id, window_start, running_seconds, idle_seconds, maintenance_seconds, error_seconds,
       running_pct, idle_pct, maintenance_pct, error_pct, downtime_incidents, defect_count
FROM {{health_of_windows}}
WHERE window_start >= '2025-03-31 12:00:00+00'
ORDER BY machine_id, window_start DESC

SELECT machine_id, window_start AS timestamp, avg_temperature AS temperature, avg_oee AS oee, scrap_rate, error_seconds
FROM {{current_windows}}
WHERE window_start >= '2025-04-01 10:00:00+00'
ORDER BY timestamp DESC, machine_id LIMIT 50

SELECT window_start AS time, avg_speed AS value, machine_id AS metric FROM {{windows_in_range}}
ORDER BY time, metric

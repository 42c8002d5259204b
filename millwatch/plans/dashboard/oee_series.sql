SELECT window_start AS time, avg_oee AS value, machine_id AS metric FROM {{windows_in_range}}
WHERE value IS NOT NULL
ORDER BY time, metric

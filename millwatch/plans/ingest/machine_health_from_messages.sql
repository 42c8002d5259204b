WITH records AS {{routed_messages}},
ordered_readings AS (
    SELECT *, (timestamp, received_at, value) AS position FROM {{typed_messages}} WHERE machine_id IS NOT NULL
),
windows AS {{metrics_of_readings}}
SELECT machine_id, window_start, total_readings, avg_oee, scrap_rate,
       running_pct AS availability_pct, error_pct, health_score
FROM {{health_of_windows}}
WHERE window_start >= '2025-04-01 11:55:00+00'

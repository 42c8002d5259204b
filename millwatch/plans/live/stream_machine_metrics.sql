WITH ordered_readings AS (SELECT *, (timestamp, log_partition, log_offset) AS position FROM {{parse_telemetry}})
SELECT * FROM {{metrics_of_readings}}

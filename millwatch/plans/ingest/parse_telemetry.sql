WITH records AS (SELECT log_partition, log_offset, value FROM telemetry_log)
SELECT * EXCLUDE (value, body)
FROM {{typed_messages}}
WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL

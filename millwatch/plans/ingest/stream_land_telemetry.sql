SELECT if(machine_id IS NULL, 'quarantined', 'landed') AS destination,
       (coalesce(timestamp, logged_at) AT TIME ZONE 'UTC')::DATE AS day,
       log_partition,
       count(*) AS records,
       count(DISTINCT machine_id) AS machines,
       min(log_offset) AS first_offset,
       max(log_offset) AS last_offset
FROM telemetry_log LEFT JOIN {{parse_telemetry}} USING (log_partition, log_offset)
GROUP BY ALL

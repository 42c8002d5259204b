WITH all_readings AS MATERIALIZED {{parse_telemetry}}
SELECT log_partition, log_offset, machine_id, alert_type, alert_level, alert_message, state AS machine_state,
       temperature, speed, oee, timestamp
FROM {{alerts_of_readings}}

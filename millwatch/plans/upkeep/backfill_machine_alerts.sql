WITH all_readings AS (SELECT * FROM readings)
SELECT reading_id, machine_id, alert_type, alert_level, alert_message, state AS machine_state,
       temperature, speed, oee, timestamp
FROM {{alerts_of_readings}}

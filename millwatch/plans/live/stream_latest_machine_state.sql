SELECT machine_id, reading_id, timestamp, state, alarm, temperature, speed, oee, operator_name, location, job_id,
       min(timestamp) OVER (PARTITION BY machine_id) AS first_seen,
       count(*) OVER (PARTITION BY machine_id) AS readings
FROM readings
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, reading_id DESC) = 1

SELECT machine_id, grid_time, reading_id, state, temperature, speed, oee,
       (epoch_us(grid_time) - epoch_us(timestamp)) / 1e6 AS age_seconds
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, timestamp) + to_minutes(unnest(range(6))) AS grid_time FROM readings)
WHERE age_seconds >= 0 AND age_seconds < 300
QUALIFY row_number() OVER (PARTITION BY machine_id, grid_time ORDER BY timestamp DESC, reading_id DESC) = 1

WITH sensed AS (
    SELECT *, unnest(['temperature', 'speed']) AS sensor, unnest([temperature, speed]) AS value
    FROM readings
    WHERE state = 'RUNNING'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id, sensor ORDER BY timestamp, reading_id)
              - row_number() OVER (PARTITION BY machine_id, sensor, value ORDER BY timestamp, reading_id) AS run
    FROM sensed
    WHERE isfinite(value)
)
SELECT machine_id, sensor, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings, value
FROM numbered
GROUP BY machine_id, sensor, value, run
HAVING count(*) >= 10

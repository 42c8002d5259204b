WITH ordered_readings AS (SELECT *, (timestamp, reading_id) AS position FROM readings)
SELECT * FROM {{metrics_of_readings}}

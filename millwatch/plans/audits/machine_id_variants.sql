SELECT *, first_value(machine_id) OVER commonest AS usual_id, first_value(readings) OVER commonest AS usual_readings
FROM (
    SELECT machine_id, count(*) AS readings, min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM readings
    GROUP BY machine_id
)
WINDOW commonest AS (PARTITION BY lower(nfc_normalize(trim(machine_id, ' '))) ORDER BY readings DESC, machine_id)
QUALIFY machine_id <> usual_id

SELECT arg_min(reading_id, number) AS first_reading_id, machine_id, min(timestamp) AS started_at,
       last(next_at ORDER BY number) AS recovered_at, last(next_state ORDER BY number) AS next_state,
       count(*) AS error_readings, (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       max(temperature) AS max_temperature
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY machine_id ORDER BY number) AS run
    FROM {{readings_in_order}}
    WHERE state = 'ERROR'
)
GROUP BY machine_id, run

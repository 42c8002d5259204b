SELECT machine_id, hour, state, sum(micros) / 1e6 AS seconds,
       sum(micros) / sum(sum(micros)) OVER (PARTITION BY machine_id, hour) AS share
FROM (
    SELECT machine_id, hour, if(state IN ('RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR'), state, 'OTHER') AS state,
           epoch_us(least(held_until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(timestamp, hour)) AS micros
    FROM (
        SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) + to_hours(unnest([0, 1])) AS hour
        FROM {{readings_in_order}}
    )
)
WHERE micros > 0
GROUP BY machine_id, hour, state

SELECT machine_id, count(*) FILTER (entered_error) AS failures,
       sum(if(state = 'RUNNING', held_micros, 0)) / 1e6 AS uptime_seconds,
       sum(if(state = 'ERROR', held_micros, 0)) / 1e6 AS downtime_seconds,
       uptime_seconds / nullif(failures, 0) AS mtbf_seconds, downtime_seconds / nullif(failures, 0) AS mttr_seconds
FROM {{readings_in_order}}
GROUP BY machine_id

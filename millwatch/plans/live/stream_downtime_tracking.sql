WITH history AS {{timely_readings}}
SELECT machine_id, count(*) AS readings,
       count(*) FILTER (state = 'ERROR') AS error_count,
       count(*) FILTER (entered_error) AS downtime_incidents,
       max(timestamp) FILTER (entered_error) AS last_error_time,
       arg_max(state IS NOT DISTINCT FROM 'ERROR', number) AS in_error
FROM {{history_in_order}}
GROUP BY machine_id

SELECT reading_id, machine_id, timestamp, entered_error,
       count(*) FILTER (state = 'ERROR') OVER so_far AS error_count,
       count(*) FILTER (entered_error) OVER so_far AS downtime_incidents,
       max(timestamp) FILTER (entered_error) OVER so_far AS last_error_time
FROM {{readings_in_order}}
WINDOW so_far AS (PARTITION BY machine_id ORDER BY number)

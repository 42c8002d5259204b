-- What a publication of the processor's tables holds once it has read the whole log.
SELECT table_name, machine_id, (time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS row_count,
       min(time) AS first_at, max(time) AS last_at, sum(amount)::BIGINT AS total
FROM (
    SELECT 'machine_metrics_5min' AS table_name, machine_id, window_start AS time, total_readings AS amount
    FROM {{stream_machine_metrics}}
    UNION ALL
    SELECT 'production_scrap', machine_id, timestamp, scrap_units FROM {{stream_scrap_events}}
)
GROUP BY ALL

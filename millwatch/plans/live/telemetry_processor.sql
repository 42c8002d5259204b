WITH all_readings AS MATERIALIZED {{parse_telemetry}}
SELECT machine_id, windows, total_readings, alarm_count, first_window, last_window,
       coalesce(stored, 0) AS scrap_events, coalesce(units, 0) AS scrap_units,
       coalesce(set_aside, 0) AS quarantined_events
FROM (
    SELECT machine_id, count(DISTINCT window_start) AS windows, count(*) AS total_readings,
           count(*) FILTER (alarm) AS alarm_count, min(window_start) AS first_window, max(window_start) AS last_window
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start FROM all_readings)
    GROUP BY machine_id
)
LEFT JOIN (
    SELECT machine_id, count(*) FILTER (rejected_for IS NULL) AS stored,
           (sum(scrap_units) FILTER (rejected_for IS NULL))::BIGINT AS units, count(rejected_for) AS set_aside
    FROM {{scrap_of_readings}}
    GROUP BY machine_id
) USING (machine_id)

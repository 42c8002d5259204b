WITH history AS {{timely_readings}}
SELECT machine_id, count(*) AS readings, max(timestamp) AS last_timestamp,
       last(quality ORDER BY timestamp, reading_id) AS quality
FROM {{quality_of_history}}
GROUP BY machine_id

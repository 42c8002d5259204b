WITH numbered AS (
    SELECT * FROM {{readings_in_order}}
), all_readings AS (
    SELECT reading.*, if(failure.timestamp <= reading.timestamp + INTERVAL 5 MINUTE, failure.timestamp, NULL) AS failed_at
    FROM numbered reading
    ASOF LEFT JOIN (SELECT * FROM numbered WHERE entered_error) failure
        ON reading.machine_id = failure.machine_id AND reading.number < failure.number
    WHERE reading.state IS DISTINCT FROM 'ERROR'
)
SELECT alert_type, alert_level, count(*) AS alerts, count(failed_at) AS hits, hits / alerts AS hit_rate,
       count(DISTINCT (machine_id, failed_at)) FILTER (failed_at IS NOT NULL) AS failures_foreseen,
       avg(epoch_us(failed_at) - epoch_us(timestamp)) / 1e6 AS avg_lead_seconds
FROM {{alerts_of_readings}}
GROUP BY alert_type, alert_level

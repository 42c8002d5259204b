WITH arrivals AS (
    SELECT machine_id,
           epoch_us(max(timestamp) OVER (ORDER BY ingested_at, reading_id))
               - epoch_us(time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE) AS overdue_micros
    FROM readings
), judged AS (
    SELECT *, overdue_micros >= allowance_seconds * 1e6 AS dropped
    FROM (SELECT *, unnest([0, 60, 120, 300, 900, 3600, 86400])::DOUBLE AS allowance_seconds FROM arrivals)
)
SELECT allowance_seconds, count(*) FILTER (dropped) AS dropped_readings, dropped_readings / count(*) AS dropped_share,
       count(DISTINCT machine_id) FILTER (dropped) AS affected_machines
FROM judged
GROUP BY allowance_seconds
ORDER BY allowance_seconds

WITH routed AS {{routed_messages}},
sightings AS (
    SELECT received_at AS seen_at, true AS at_broker, false AS repeated,
           NOT EXISTS (SELECT 1 FROM telemetry_log l WHERE l.value = r.value) AS unmatched
    FROM routed r
    UNION ALL
    SELECT logged_at, false,
           value IS NOT NULL
               AND row_number() OVER (PARTITION BY value ORDER BY logged_at, log_partition, log_offset) > 1,
           NOT EXISTS (SELECT 1 FROM routed r WHERE r.value = l.value)
    FROM telemetry_log l
)
SELECT time_bucket(INTERVAL 1 HOUR, seen_at) AS hour,
       count(*) FILTER (at_broker) AS received,
       count(*) FILTER (NOT at_broker) AS logged,
       count(*) FILTER (at_broker AND unmatched) AS not_logged,
       count(*) FILTER (NOT at_broker AND unmatched) AS not_received,
       count(*) FILTER (repeated) AS repeated_in_log
FROM sightings
GROUP BY hour

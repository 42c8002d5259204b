WITH stops AS MATERIALIZED (
    SELECT location, timestamp, held_until FROM {{readings_in_order}} WHERE state = 'ERROR' AND held_micros > 0
), spans AS (
    SELECT *, epoch_us(lead(since) OVER (PARTITION BY location ORDER BY since)) - epoch_us(since) AS micros
    FROM (SELECT location, timestamp AS since FROM stops UNION SELECT location, held_until FROM stops)
), counted AS (
    SELECT spans.location, since, micros, count(*) AS down
    FROM spans JOIN stops
        ON spans.location IS NOT DISTINCT FROM stops.location AND timestamp <= since AND since < held_until
    GROUP BY ALL
)
SELECT location, max(down) AS peak_machines_down, first(since ORDER BY down DESC, since) AS peak_at,
       sum(micros) / 1e6 AS any_down_seconds, sum(down * micros) / 1e6 AS machine_down_seconds
FROM counted
GROUP BY location

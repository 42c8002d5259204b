WITH between_stops AS (
    SELECT *, number - row_number() OVER (PARTITION BY machine_id ORDER BY number) AS life
    FROM {{readings_in_order}}
    WHERE state IS NULL OR state NOT IN ('ERROR', 'MAINTENANCE')
), lives AS (
    SELECT (sum(held_micros) FILTER (state = 'RUNNING') // 60000000)::BIGINT AS running_minutes,
           last(next_state ORDER BY number) IS NOT DISTINCT FROM 'ERROR' AS failed
    FROM between_stops
    GROUP BY machine_id, life
    HAVING running_minutes IS NOT NULL
), ages AS (
    SELECT running_minutes, (sum(count(*)) OVER (ORDER BY running_minutes DESC))::BIGINT AS at_risk,
           count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS censored
    FROM lives
    GROUP BY running_minutes
)
SELECT *, product(1 - failures / at_risk) OVER (ORDER BY running_minutes) AS survival FROM ages

-- All 16 counts of every machine that has a transition between known states.
WITH seen AS (
    SELECT machine_id, state AS origin, next_state AS destination, count(*) AS moves
    FROM {{readings_in_order}}
    WHERE state IN ('RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR')
      AND next_state IN ('RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR')
    GROUP BY ALL
), origins AS (
    SELECT DISTINCT machine_id, unnest(['RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR']) AS origin FROM seen
)
SELECT machine_id, origin, destination, coalesce(moves, 0) AS moves,
       (sum(coalesce(seen.moves, 0)) OVER (PARTITION BY machine_id, origin))::BIGINT AS departures
FROM (SELECT *, unnest(['RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR']) AS destination FROM origins)
LEFT JOIN seen USING (machine_id, origin, destination)

-- Squaring the matrix 40 times takes the chain 2^40 steps, after which every row is the limit.
WITH RECURSIVE powers AS (
    SELECT machine_id, origin, destination, departures, (moves + 1) / (departures + 4) AS chance, 0 AS squarings
    FROM {{transition_matrices}}
    UNION ALL
    SELECT a.machine_id, a.origin, b.destination, a.departures,
           sum(a.chance * b.chance) / sum(sum(a.chance * b.chance)) OVER (PARTITION BY a.machine_id, a.origin),
           a.squarings + 1
    FROM powers a JOIN powers b ON a.machine_id = b.machine_id AND a.destination = b.origin
    WHERE a.squarings < 40
    GROUP BY a.machine_id, a.origin, b.destination, a.departures, a.squarings
)
SELECT machine_id, origin AS state, departures AS observed_transitions, chance AS long_run_share
FROM powers
WHERE squarings = 40 AND origin = destination

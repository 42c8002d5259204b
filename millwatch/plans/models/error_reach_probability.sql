WITH RECURSIVE matrices AS MATERIALIZED {{transition_matrices}},
reach AS (
    SELECT DISTINCT machine_id, origin AS state, (origin = 'ERROR')::DOUBLE AS chance, 0 AS steps FROM matrices
    UNION ALL
    SELECT m.machine_id, m.origin,
           if(m.origin = 'ERROR', 1, coalesce(sum(m.moves * r.chance) / nullif(m.departures, 0), 0)), r.steps + 1
    FROM matrices m JOIN reach r ON m.machine_id = r.machine_id AND m.destination = r.state
    WHERE r.steps < 60
    GROUP BY m.machine_id, m.origin, m.departures, r.steps
)
SELECT machine_id, state, chance AS error_probability FROM reach WHERE steps = 60 AND state <> 'ERROR'

SELECT state AS from_state, next_state AS to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS probability
FROM {{readings_in_order}}
WHERE state IS NOT NULL AND next_state IS NOT NULL
GROUP BY state, next_state

SELECT *, (epoch_us(resumed_at) - epoch_us(last_heard_at)) / 1e6 AS silent_seconds
FROM (
    SELECT machine_id, ingested_at AS last_heard_at,
           lead(ingested_at) OVER (PARTITION BY machine_id ORDER BY ingested_at) AS resumed_at
    FROM readings
)
WHERE coalesce(resumed_at, (SELECT max(ingested_at) FROM readings)) > last_heard_at + INTERVAL 600 SECOND

WITH records AS (SELECT * FROM telemetry_log),
objects AS (SELECT machine_id, body, to_json(m) AS typed FROM {{typed_messages}} m WHERE body IS NOT NULL),
fields AS (
    SELECT column_name AS field
    FROM (DESCRIBE SELECT * EXCLUDE (reading_id, ingested_at) FROM readings) WHERE column_type <> 'VARCHAR'
)
SELECT field,
       count(body) - count(body ->> field) AS missing,
       count(body ->> field) - count(typed ->> field) AS failed,
       count(typed ->> field) AS converted,
       count(DISTINCT machine_id) FILTER ((body ->> field) IS NOT NULL AND (typed ->> field) IS NULL)
           AS failing_machines
FROM fields LEFT JOIN objects ON true
GROUP BY field

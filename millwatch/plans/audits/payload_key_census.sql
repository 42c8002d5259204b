WITH records AS (SELECT * FROM telemetry_log),
objects AS (
    SELECT body, body ->> 'firmware_version' AS firmware_version,
           count(*) OVER (PARTITION BY body ->> 'firmware_version') AS of_firmware
    FROM {{json_objects}} WHERE body IS NOT NULL
)
SELECT firmware_version, json_key, count(*) AS messages,
       count(*) FILTER (json_type(body, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) = 'NULL')
           AS null_values,
       count(*) / max(of_firmware) AS share,
       json_key IN (
           SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (reading_id, ingested_at) FROM readings)
       ) AS known
FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS json_key FROM objects)
GROUP BY firmware_version, json_key

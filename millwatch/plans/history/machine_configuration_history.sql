SELECT machine_id, row_number() OVER in_order AS version, firmware_version, location,
       min(timestamp) AS valid_from, lead(min(timestamp)) OVER in_order AS valid_to, count(*) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY number)
              - row_number() OVER (PARTITION BY machine_id, firmware_version, location ORDER BY number) AS run
    FROM {{readings_in_order}}
    WHERE firmware_version IS NOT NULL AND location IS NOT NULL
)
GROUP BY machine_id, firmware_version, location, run
WINDOW in_order AS (PARTITION BY machine_id ORDER BY min(number))

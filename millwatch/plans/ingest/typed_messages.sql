-- The rows of "records" with "body" and the 29 message fields, each null if it cannot be read.
SELECT * EXCLUDE (moments, decimals, integers),
       moments[1] AS timestamp,
       body ->> 'machine_id' AS machine_id,
       decimals[1] AS temperature,
       decimals[2] AS speed,
       body ->> 'state' AS state,
       CASE WHEN lower(trim(body ->> 'alarm')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(body ->> 'alarm')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS alarm,
       decimals[3] AS oee,
       moments[2] AS last_maintenance,
       body ->> 'operator_name' AS operator_name,
       body ->> 'shift' AS shift,
       integers[1] AS production_count,
       body ->> 'location' AS location,
       body ->> 'firmware_version' AS firmware_version,
       body ->> 'job_id' AS job_id,
       decimals[4] AS job_progress,
       integers[2] AS target_units,
       integers[3] AS produced_units,
       moments[3] AS order_start_time,
       integers[4] AS elapsed_time_sec,
       integers[5] AS good_units,
       integers[6] AS scrap_units,
       decimals[5] AS quality_score,
       integers[7] AS error_count,
       integers[8] AS downtime_incidents,
       body ->> 'last_error_time' AS last_error_time,
       body ->> 'scrap_reason' AS scrap_reason,
       body ->> 'scrap_category' AS scrap_category,
       integers[9] AS total_good_units,
       integers[10] AS total_scrap_units
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(trim(t), '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-]\d\d:\d\d)')
                 THEN try_cast(trim(t) AS TIMESTAMPTZ)
                 WHEN regexp_full_match(trim(t), '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                 THEN try_cast(trim(t) AS TIMESTAMP) AT TIME ZONE 'UTC' END
            FOR t IN json_extract_string(body, ['timestamp', 'last_maintenance', 'order_start_time'])] AS moments,
           [try_cast(t AS DOUBLE) FOR t IN json_extract_string(
               body, ['temperature', 'speed', 'oee', 'job_progress', 'quality_score'])] AS decimals,
           [try_cast(regexp_extract(t, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) FOR t IN json_extract_string(
               body, ['production_count', 'target_units', 'produced_units', 'elapsed_time_sec', 'good_units',
                      'scrap_units', 'error_count', 'downtime_incidents', 'total_good_units', 'total_scrap_units']
           )] AS integers
    FROM {{json_objects}}
)

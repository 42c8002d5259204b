SELECT machine_id, rule, count(*) AS violations, count(*) / max(of_machine) AS share,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM (
    SELECT machine_id, timestamp, count(*) OVER (PARTITION BY machine_id) AS of_machine, unnest([
        if(temperature NOT BETWEEN 20 AND 80, 'temperature', NULL),
        if(speed NOT BETWEEN 0 AND 1200, 'speed', NULL),
        if(oee NOT BETWEEN 0 AND 1, 'oee', NULL),
        if(quality_score NOT BETWEEN 0 AND 1, 'quality_score', NULL),
        if(good_units < 0, 'good_units', NULL),
        if(scrap_units < 0, 'scrap_units', NULL),
        if(state NOT IN ('RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR'), 'state', NULL),
        if(shift NOT IN ('Morning', 'Afternoon', 'Night'), 'shift', NULL),
        if(length(firmware_version) > 20, 'firmware_version', NULL),
        if(length(machine_id) > 50, 'machine_id', NULL),
        if(length(job_id) > 50, 'job_id', NULL),
        if(length(scrap_category) > 50, 'scrap_category', NULL),
        if(length(operator_name) > 100, 'operator_name', NULL),
        if(length(scrap_reason) > 100, 'scrap_reason', NULL),
        if(length(location) > 200, 'location', NULL)
    ]) AS rule
    FROM readings
)
WHERE rule IS NOT NULL
GROUP BY machine_id, rule

-- The rows of "all_readings" that are scrap events, with the first constraint that each breaks.
SELECT *, good_units::BIGINT + scrap_units AS total_produced_units,
       if(total_produced_units > 0, scrap_units / total_produced_units, 0) AS scrap_rate,
       CASE WHEN length(machine_id) > 50 THEN 'machine_id'
            WHEN length(job_id) > 50 THEN 'job_id'
            WHEN length(scrap_reason) > 100 THEN 'scrap_reason'
            WHEN length(scrap_category) > 50 THEN 'scrap_category'
            WHEN good_units IS NULL THEN 'good_units' END AS rejected_for
FROM all_readings
WHERE scrap_units > 0 AND scrap_reason IS NOT NULL

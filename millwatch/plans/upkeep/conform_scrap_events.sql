WITH all_readings AS (SELECT * FROM readings)
SELECT reading_id, machine_id, timestamp, job_id, scrap_units, scrap_reason, scrap_category,
       total_produced_units, good_units, scrap_rate, quality_score, rejected_for
FROM {{scrap_of_readings}}

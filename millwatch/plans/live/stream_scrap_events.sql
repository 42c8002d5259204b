WITH all_readings AS {{parse_telemetry}}
SELECT log_partition, log_offset, machine_id, timestamp, job_id, scrap_units, scrap_reason, scrap_category,
       total_produced_units, good_units, scrap_rate, quality_score
FROM {{scrap_of_readings}}
WHERE rejected_for IS NULL

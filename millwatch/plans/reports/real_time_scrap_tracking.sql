SELECT id, machine_id, job_id, scrap_units, scrap_reason, scrap_category, scrap_rate, quality_score, timestamp,
       operator_name, shift
FROM production_scrap
LEFT JOIN (
    SELECT machine_id, last(operator_name ORDER BY window_start, id) AS operator_name,
           last(shift ORDER BY window_start, id) AS shift
    FROM machine_metrics_5min
    GROUP BY ALL
) USING (machine_id)
WHERE timestamp >= '2025-04-01 11:00:00+00'
ORDER BY timestamp DESC, id

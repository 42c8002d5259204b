SELECT machine_id, alert_level, count(*) AS alert_count, max(timestamp) AS last_alert,
       string_agg(DISTINCT alert_type, ',' ORDER BY alert_type) AS alert_types
FROM machine_alerts
WHERE timestamp >= '2025-04-01 11:00:00+00'
GROUP BY machine_id, alert_level
ORDER BY machine_id, alert_level <> 'CRITICAL', alert_level <> 'WARNING', alert_level

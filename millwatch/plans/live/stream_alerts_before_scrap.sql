SELECT s.id, s.machine_id, s.timestamp, s.scrap_units,
       count(a.id) AS alerts, count(*) FILTER (a.alert_level = 'CRITICAL') AS critical_alerts,
       max(a.timestamp) AS last_alert_at
FROM production_scrap s
LEFT JOIN machine_alerts a
    ON a.machine_id = s.machine_id AND a.timestamp BETWEEN s.timestamp - INTERVAL 60 SECOND AND s.timestamp
GROUP BY ALL
